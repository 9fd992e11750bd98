"""Long-to-wide pivots and keyed lookups that respect delivery order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_first(
    df: DataFrame,
    index: Sequence[str],
    variable: str,
    value: str,
    columns: Mapping[str, str],
    order: str,
    drop_empty: bool = True,
) -> DataFrame:
    """Long to wide: per index and variable, the first non-null value by ``order``.

    ``columns`` maps each variable value to its output column; other
    variables are ignored. Implemented as one conditional ``min_by`` per
    output column in a single hash aggregate, so there is one shuffle on the
    index keys and partial aggregation before it. Rows whose ordering is null
    are skipped by ``min_by``, which is how nulls and other variables are
    excluded. With ``drop_empty`` a group whose output columns are all null is
    dropped.
    """
    aggs = []
    for var_value, out in columns.items():
        hit = (F.col(variable) == F.lit(var_value)) & F.col(value).isNotNull()
        aggs.append(F.min_by(F.col(value), F.when(hit, F.col(order))).alias(out))
    wide = df.groupBy(*index).agg(*aggs)
    if drop_empty:
        any_value = F.lit(False)
        for out in columns.values():
            any_value = any_value | F.col(out).isNotNull()
        wide = wide.where(any_value)
    return wide


def lookup_last_wins(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key holding the value of its highest-``order`` row.

    The value may be null: the latest row wins even when its value is empty.
    """
    latest = F.max_by(F.struct(F.col(value).alias("v")), F.col(order))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, F.col("_latest.v").alias(value))
