"""How new postings move with AI release pressure: over all months, and around the strongest ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.functions import month_start

SERIES = ("market", "display_name")
WINDOW_MONTHS = 3
COLLINEAR = 1e-9  # share of its own spread left to a regressor that the other one explains


def pressure_effect_on_postings(sector: DataFrame, pressure: DataFrame) -> DataFrame:
    """Per sector group, how far new postings move with the pressure of their month.

    Least squares over the monthly means of all series of a group fits a level for
    each series, one trend and one effect. Levels drop out when everything is
    measured from the series' own means, so each series is reduced to its spreads
    and those are summed: two aggregates, whatever the number of series. The pressure
    calendar has one row per month of the study and is broadcast.

    ``std_error`` assumes errors of equal variance and is null without degrees of
    freedom. All three estimates are null when the observations don't tell trend
    and effect apart. Months outside the calendar don't count.
    """
    first = pressure.agg(F.min("month").alias("first"))
    calendar = pressure.crossJoin(F.broadcast(first)).select(
        "month",
        F.months_between("month", "first").alias("t"),
        F.col("rolling_3m_pressure").alias("x"),
    )
    observed = (
        sector.where("new_postings_index is not null")
        .groupBy("sector_group", *SERIES, month_start("date").alias("month"))
        .agg(F.avg("new_postings_index").alias("y"))
        .join(F.broadcast(calendar), "month")
    )
    spreads = {a + b: F.covar_pop(a, b) * F.count(F.lit(1)) for a, b in ("tt", "xx", "yy", "tx", "ty", "xy")}
    per_series = observed.groupBy("sector_group", *SERIES).agg(
        F.count(F.lit(1)).alias("n"), *[spread.alias(name) for name, spread in spreads.items()]
    )
    groups = per_series.groupBy("sector_group").agg(
        F.count(F.lit(1)).alias("series"), F.sum("n").alias("observations"), *[F.sum(name).alias(name) for name in spreads]
    )
    left = F.col("tt") * F.col("xx") - F.col("tx") * F.col("tx")
    known = left > COLLINEAR * F.col("tt") * F.col("xx")
    freedom = F.col("observations") - F.col("series") - 2
    fitted = groups.withColumns(
        {
            "pressure_effect": F.when(known, (F.col("xy") * F.col("tt") - F.col("ty") * F.col("tx")) / left),
            "trend_per_month": F.when(known, (F.col("ty") * F.col("xx") - F.col("xy") * F.col("tx")) / left),
        }
    )
    unexplained = F.greatest(
        F.lit(0.0), F.col("yy") - F.col("pressure_effect") * F.col("xy") - F.col("trend_per_month") * F.col("ty")
    )
    error = F.when(known & (freedom > 0), F.sqrt(unexplained / freedom * F.col("tt") / left))
    return fitted.select(
        "sector_group", "series", "observations", "pressure_effect", "trend_per_month", error.alias("std_error")
    )


def pressure_surge_response(
    sector: DataFrame, surges: DataFrame, months: int = WINDOW_MONTHS, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Each series' mean new postings in the months before and after each surge.

    ``surges`` are the few months to look at, with their ``weighted_pressure``. A
    series' days are first summed by month. Each monthly sum is then copied to the
    surges it lies near, so overlapping windows need no range join. Every series
    meets every surge, also one without values nearby.
    """
    by_month = sector.groupBy(*keys, month_start("date").alias("near")).agg(
        F.sum("new_postings_index").alias("total"), F.count("new_postings_index").alias("n")
    )
    events = F.broadcast(surges.select("month", "weighted_pressure"))
    # One row per series and surge is what the result holds anyway.
    pairs = by_month.select(*keys).distinct().crossJoin(events)
    steps = F.array(*[F.lit(s) for s in range(-months, months + 1) if s])
    near = surges.select("month", "weighted_pressure", F.explode(steps).alias("step"))
    near = near.withColumn("near", F.add_months("month", F.col("step")).cast("date"))
    held = by_month.join(F.broadcast(near), "near").select(*keys, "month", "weighted_pressure", "step", "total", "n")
    empty = pairs.select(
        *keys, "month", "weighted_pressure", F.lit(0).alias("step"), F.lit(None).cast("double").alias("total"), F.lit(0).alias("n")
    )

    def mean(side):
        return F.try_divide(F.sum(F.when(side, F.col("total"))), F.sum(F.when(side, F.col("n"))))

    before, after = F.col("before_mean"), F.col("after_mean")
    return (
        held.unionByName(empty)
        .groupBy("month", *keys, "weighted_pressure")
        .agg(mean(F.col("step") < 0).alias("before_mean"), mean(F.col("step") > 0).alias("after_mean"))
        .withColumn("change_pct", F.try_divide(after - before, before) * 100)
    )


def postings_drawdown(sector: DataFrame) -> DataFrame:
    """Each series' deepest fall in new postings from an earlier peak, and whether it has recovered.

    The trough is the earliest date with the largest fall, the peak the earliest
    date with the highest value up to then, and recovery the first later date that
    reaches it again. Without any fall there are no dates. All steps work on whole
    series, whose length is bounded by the calendar, after one shuffle.
    """
    key = ", ".join(SERIES)
    days = sector.where("new_postings_index is not null").select(*SERIES, "date", F.col("new_postings_index").alias("value"))
    peaks = days.withColumn(
        "peak", F.expr(f"max(struct(value, -unix_date(date) as day)) over (partition by {key} order by date)")
    )
    falls = peaks.withColumn(
        "low",
        F.expr(
            "min(struct(value - peak.value as fall, date, value, peak.value as top, -peak.day as top_day)) "
            f"over (partition by {key})"
        ),
    )
    back = F.min(F.when((F.col("date") > F.col("low.date")) & (F.col("value") >= F.col("low.top")), F.col("date")))
    found = falls.groupBy(*SERIES, "low").agg(back.alias("recovered_date"))
    fell = F.col("low.fall") < 0
    return found.select(
        *SERIES,
        F.when(fell, -F.col("low.fall")).otherwise(0.0).alias("fall"),
        F.when(fell, F.date_from_unix_date("low.top_day")).alias("peak_date"),
        F.when(fell, F.col("low.top")).alias("peak_value"),
        F.when(fell, F.col("low.date")).alias("trough_date"),
        F.when(fell, F.col("low.value")).alias("trough_value"),
        F.when(fell, F.col("recovered_date")).alias("recovered_date"),
    )
