"""Regular time series: gap-free calendars and growth against a base period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.functions.numbers import percent_change, round_half_even


def fill_periods(
    df: DataFrame, keys: Sequence[str], period: str, periods: Column, counts: Sequence[str]
) -> DataFrame:
    """One row per key and period of the array ``periods``, with zero counts where ``df`` has none.

    ``df`` is already aggregated: at most one row per key and period. Keys found
    only outside ``periods`` are kept, null keys too; without ``keys`` there is
    one series, also for an empty ``df``. Each key gathers its periods, of which
    there are no more than ``periods`` lists, and expands the calendar in place,
    so ``df`` is computed once and nothing is joined.
    """
    listed = F.when(F.array_contains(periods, F.col(period)), F.struct(period, F.struct(*counts)))
    series = df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(listed)).alias("_found"))
    expanded = series.select(*keys, F.explode(periods).alias(period), "_found")
    found = F.try_element_at("_found", F.col(period))
    return expanded.select(
        *keys, period, *[F.coalesce(found[c], F.lit(0)).cast("long").alias(c) for c in counts]
    )


def baseline_join(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    base_period,
    cols: Sequence[str],
    prefix: str = "base_",
    base_rows: DataFrame | None = None,
) -> DataFrame:
    """Give each row the ``cols`` of every base-period row with the same keys.

    A left equi-join: a missing base gives nulls and a repeated base row
    multiplies rows. Spark picks the strategy at run time: adaptive execution
    broadcasts the base side when its measured size is under the broadcast
    threshold and shuffles both sides on ``keys`` otherwise.

    ``base_rows`` may supply the same rows read with a narrower scan (for
    example only the base period's files); it defaults to ``df`` itself.
    """
    base = (df if base_rows is None else base_rows).where(F.col(period) == F.lit(base_period)).select(
        *[F.col(k) for k in keys], *[F.col(c).alias(prefix + c) for c in cols]
    )
    return df.join(base, list(keys), "left")


def growth_columns(df: DataFrame, pairs: Sequence[tuple[str, str]], prefix: str = "base_", digits: int = 2) -> DataFrame:
    """Add rounded percent change of each ``(value, out)`` against ``prefix + value``."""
    return df.withColumns(
        {out: round_half_even(percent_change(F.col(v), F.col(prefix + v)), digits) for v, out in pairs}
    )
