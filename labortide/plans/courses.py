"""The course of postings over the months: level shifts, forecasts, knowledge work against the rest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labortide.functions import month_start, trim_text
from labortide.plans.postings import kept_sectors

SERIES = ("market", "display_name")
YEAR = 12
HISTORY = 3 * YEAR  # months that a forecast looks back
FORECAST_STARTS = (dt.date(2025, 5, 1), dt.date(2026, 5, 1))
# A course other than the last value must have forecast the year before with at most this share of its error.
CLEARLY_BETTER = 0.5


def monthly_values(sector: DataFrame) -> DataFrame:
    """Mean new-postings index of each series and month that has one.

    Equal values keep their exact value as mean, so that flat series stay flat.
    """
    value = F.col("new_postings_index")
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
    dated = sector.where(value.isNotNull())
    return dated.groupBy(*SERIES, month_start("date").alias("month")).agg(mean.alias("value"))


def postings_level_shift(sector: DataFrame) -> DataFrame:
    """The month in which each series moved to a new level, and how much that explains.

    Every month but the first parts a series in two. The best month leaves the
    smallest squared distances to the means of the parts; the earliest one wins a
    tie. Flat series and those of one month have none. Windows hold one series,
    whose length is bounded by the calendar.
    """
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("month")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)

    def spread(window) -> Column:
        return F.coalesce(F.var_pop("value").over(window) * F.count("value").over(window), F.lit(0.0))

    parted = monthly_values(sector).select(
        *SERIES,
        "month",
        F.avg("value").over(before).alias("before_mean"),
        F.avg("value").over(after).alias("after_mean"),
        (spread(before) + spread(after)).alias("left"),
        spread(series).alias("total"),
        (F.min("value").over(series) < F.max("value").over(series)).alias("moves"),
    )
    split = F.col("moves") & F.col("before_mean").isNotNull()
    least = F.min(F.when(split, F.col("left"))).over(series)
    # Sums that differ only by rounding count as equal.
    best = split & (F.col("left") <= least + F.col("total") * 1e-12)
    share = 1 - F.col("left") / F.col("total")
    shift = F.struct("month", "before_mean", "after_mean", share.alias("share"))
    found = parted.withColumn("shift", F.when(best, shift)).groupBy(*SERIES).agg(
        F.count("*").alias("months"), F.min("shift").alias("shift")
    )
    return found.select(
        *SERIES,
        "months",
        F.col("shift.month").alias("shift_month"),
        "shift.before_mean",
        "shift.after_mean",
        F.col("shift.share").alias("explained_share"),
    )


def month_number(month: Column) -> Column:
    return F.year(month) * YEAR + F.month(month)


def postings_forecast(sector: DataFrame, starts: Sequence[dt.date] = FORECAST_STARTS) -> DataFrame:
    """Each series' new postings for a year from each start, from what was known before it.

    A series stays at its last monthly value, unless its last three years are
    complete and another course would have forecast the latest of them with
    clearly less error: a straight line, or a repetition of the year before.
    Series without a value before the first start have no forecast. ``actual``
    shows what came, where it is known. A series is one group of at most
    ``HISTORY`` values per start.
    """
    values = monthly_values(sector)
    start = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    known = values.select(*SERIES, "month", "value", start).where("month < start")
    known = known.withColumn("age", month_number(F.col("start")) - month_number(F.col("month")))

    def slope(oldest: int, newest: int) -> Column:
        return F.regr_slope(F.when(F.col("age").between(newest, oldest), F.col("value")), -F.col("age"))

    recent = F.collect_list(F.when(F.col("age") <= HISTORY, F.struct("age", "value")))
    series = known.groupBy(*SERIES, "start").agg(
        F.max_by("value", "month").alias("last_value"),
        F.min("month").alias("first_month"),
        F.map_from_entries(recent).alias("at"),
        slope(HISTORY, 1).alias("slope"),
        slope(HISTORY, YEAR + 1).alias("old_slope"),
    )

    def error(guess) -> Column:
        """Summed error over the latest known year of what was guessed from the years before."""
        missed = F.transform(F.sequence(F.lit(1), F.lit(YEAR)), lambda age: F.abs(F.try_element_at("at", age) - guess(age)))
        return F.reduce(missed, F.lit(0.0), lambda total, x: total + x)

    base = F.try_element_at("at", F.lit(YEAR + 1))
    judged = series.withColumns(
        {
            "stay": error(lambda age: base),
            "line": error(lambda age: base + F.col("old_slope") * (YEAR + 1 - age)),
            "repeat": error(lambda age: F.try_element_at("at", age + YEAR)),
        }
    )
    complete = F.size("at") == HISTORY
    bar = F.col("stay") * CLEARLY_BETTER
    ahead = judged.where(F.col("first_month") < F.lit(min(starts))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(YEAR)))
    )
    forecast = (
        F.when(complete & (F.col("repeat") < bar) & (F.col("repeat") <= F.col("line")), F.try_element_at("at", YEAR + 1 - F.col("step")))
        .when(complete & (F.col("line") < bar), F.col("last_value") + F.col("slope") * F.col("step"))
        .otherwise(F.col("last_value"))
    )
    ahead = ahead.select(*SERIES, F.add_months("start", F.col("step") - 1).alias("month"), forecast.alias("forecast"), "last_value")
    actual = values.withColumnRenamed("value", "actual")
    return ahead.join(actual, [*SERIES, "month"], "left").select(*SERIES, "month", "forecast", "actual", "last_value")


def knowledge_work_gap(pivot: DataFrame, pressure: DataFrame) -> DataFrame:
    """Mean new postings of the kept sectors against all others, per month and market.

    Names that differ from a kept sector only in case or outer white space are on
    neither side, as they may be either. The month's release pressure stands beside.
    """
    name = F.col("display_name")
    knowledge = name.isin(kept_sectors())
    resembles = F.lower(trim_text(name)).isin([s.lower() for s in kept_sectors()])
    value = F.col("new_postings_index")
    means = (
        pivot.where(value.isNotNull() & (knowledge | ~resembles))
        .groupBy(month_start("date").alias("month"), "market")
        .agg(F.avg(F.when(knowledge, value)).alias("knowledge_mean"), F.avg(F.when(~knowledge, value)).alias("other_mean"))
    )
    return means.join(pressure.select("month", "rolling_3m_pressure"), "month", "left").select(
        "month", "market", "knowledge_mean", "other_mean",
        (F.col("knowledge_mean") - F.col("other_mean")).alias("gap"), "rolling_3m_pressure",
    )
