"""Chart tables: postings and wages set beside release pressure."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.functions import month_start
from labortide.plans.postings import kept_sectors


def _monthly_pressure_side(pressure: DataFrame) -> DataFrame:
    """The calendar's pressure rows for a join on month.

    The calendar has one row per month of a fixed study period, so its size
    does not grow with the data and broadcasting it is always safe.
    """
    return F.broadcast(pressure.select("month", "weighted_pressure", "rolling_3m_pressure"))


def postings_pressure_overlay(
    national: DataFrame, pressure: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Dated national rows within [lo, hi] beside their month's pressure."""
    cond = F.col("date").isNotNull()
    if lo is not None:
        cond = cond & (F.col("date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("date") <= F.lit(hi))
    dated = national.where(cond).withColumn("month", month_start(F.col("date")))
    return dated.join(_monthly_pressure_side(pressure), "month", "left").select(
        "date", "market", "new_postings_SA", "new_postings_NSA", "month", "weighted_pressure",
        "rolling_3m_pressure",
    )


def sector_pressure_overlay(sector: DataFrame, pressure: DataFrame) -> DataFrame:
    """Every sector row beside its month's pressure."""
    with_month = sector.withColumn("month", month_start(F.col("date")))
    return with_month.join(_monthly_pressure_side(pressure), "month", "left").select(
        "date", "market", "display_name", "new_postings_index", "total_postings_index", "month",
        "weighted_pressure", "rolling_3m_pressure",
    )


def sector_overlay(
    sector: DataFrame, national: DataFrame, selected: Sequence[str] | None = None
) -> DataFrame:
    """Chosen sectors' rows beside the national index of the same date and market.

    Both sides grow with the data, so no side is forced to broadcast: the
    join is on (date, market) and adaptive execution picks a broadcast only
    when the national side's measured size is under the threshold. National
    rows without a date can never match and are filtered before the join.
    """
    chosen = list(selected) if selected is not None else kept_sectors()
    left = sector.where(F.col("display_name").isin(chosen)).select(
        "date", "market", "display_name", "new_postings_index", "total_postings_index"
    )
    right = national.where(F.col("date").isNotNull())
    return left.join(right, ["date", "market"], "left").select(
        "date", "market", "display_name", "new_postings_index", "total_postings_index",
        "new_postings_SA", "new_postings_NSA",
    )


def year_pressure(pressure: DataFrame) -> DataFrame:
    """Weighted pressure summed per calendar year of the monthly calendar."""
    return pressure.groupBy(F.year("month").cast("long").alias("year")).agg(
        F.sum("weighted_pressure").cast("long").alias("year_pressure")
    )


def pressure_vs_wage_growth(
    growth: DataFrame, pressure: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Every growth row beside the summed release pressure of its year.

    The yearly side has one row per calendar year of the study period, so it
    is broadcast.
    """
    yearly = F.broadcast(year_pressure(pressure))
    return growth.join(yearly, "year", "left").select(
        "year", *by, "OCC_CODE", "sector_label", "wage_growth_pct", "year_pressure"
    )


def pressure_vs_wage_growth_by_area(growth_by_area: DataFrame, pressure: DataFrame) -> DataFrame:
    return pressure_vs_wage_growth(growth_by_area, pressure, ["AREA"])


def sector_postings_monthly(sector: DataFrame) -> DataFrame:
    """Monthly mean of each series' daily new and total index, with day counts.

    One hash aggregate on (market, sector, month) with a partial step in every
    task; a month of a series has at most one row per day, so the output is
    bounded by the calendar per series.
    """
    return sector.groupBy(
        "market", "display_name", month_start(F.col("date")).alias("month")
    ).agg(
        F.count("new_postings_index").alias("new_days"),
        F.avg("new_postings_index").alias("mean_new_postings_index"),
        F.count("total_postings_index").alias("total_days"),
        F.avg("total_postings_index").alias("mean_total_postings_index"),
    )


LAG_CORRELATION_MIN_MONTHS = 3


def postings_pressure_lag_correlation(
    monthly: DataFrame, pressure: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Pearson correlation of each series' monthly new-postings mean with the
    release pressure of ``lag_months`` earlier, for lags 0..``max_lag``.

    A positive correlation at lag k means months of many releases tend to be
    followed k months later by months of high postings in that sector and
    market. Only months present on both sides count; the correlation is null
    with fewer than three months or when either side is constant.

    The pressure side is the calendar times the lags (75 months by at most
    ``max_lag + 1`` shifts), a size fixed by the study period, so it is
    broadcast and the series side is never shuffled for the join; the
    per-series correlation is an aggregate with a partial step per task.
    """
    lagged = pressure.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_months"),
        F.col("month").alias("pressure_month"),
        F.col("weighted_pressure").cast("double").alias("pressure"),
    ).select(
        "lag_months", F.add_months("pressure_month", F.col("lag_months")).alias("month"), "pressure",
    )
    series = monthly.where(F.col("mean_new_postings_index").isNotNull()).select(
        "market", "display_name", "month", F.col("mean_new_postings_index").alias("postings")
    )
    joined = series.join(F.broadcast(lagged), "month")
    stats = joined.groupBy("market", "display_name", "lag_months").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.try_divide(
            F.covar_pop("postings", "pressure"), F.stddev_pop("postings") * F.stddev_pop("pressure")
        ).alias("_corr"),
        (F.min("postings") < F.max("postings")).alias("_x_varies"),
        (F.min("pressure") < F.max("pressure")).alias("_y_varies"),
    )
    defined = (
        (F.col("n_months") >= F.lit(LAG_CORRELATION_MIN_MONTHS)) & F.col("_x_varies") & F.col("_y_varies")
    )
    return stats.select(
        "market", "display_name", F.col("lag_months").cast("long").alias("lag_months"), "n_months",
        F.when(defined, F.col("_corr")).alias("correlation"),
    )
