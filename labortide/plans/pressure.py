"""Release pressure: gap-free monthly counts, weighted score and rolling mean,
overall or as one series per key (domain, accessibility, organization, ...)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import month_spine_column, month_start, round_half_even, weighted_score
from labortide.operators.ranking import top_k, top_k_per_group
from labortide.operators.series import fill_periods
from labortide.plans.releases import explode_names

PRESSURE_COLUMNS = (
    "month", "total_releases", "milestone_releases", "weighted_pressure", "rolling_3m_pressure",
)


def monthly_counts(releases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series key and month: releases with a model name, and milestones.

    A hash aggregate with a partial step in every task, so the shuffle moves
    at most one row per task, key and month, whatever the input size.
    """
    return releases.groupBy(*keys, month_start(F.col("publication_date")).alias("month")).agg(
        F.count(F.col("model")).alias("total_releases"),
        F.count_if(F.col("is_milestone")).alias("milestone_releases"),
    )


def gap_free_pressure(
    counts: DataFrame,
    keys: Sequence[str] = (),
    start: dt.date = config.SPINE_START,
    end: dt.date = config.SPINE_END,
    rows: int = config.ROLLING_ROWS,
) -> DataFrame:
    """Complete every series to the calendar, score it and add the rolling mean.

    Every key found in ``counts`` (months outside the calendar included) gets
    one row per calendar month; months outside the calendar feed neither a
    count nor a mean. The window runs per key over one row per calendar month,
    in the partitioning that completing the series has left.
    """
    keys = list(keys)
    filled = fill_periods(
        counts, keys, "month", month_spine_column(start, end), ["total_releases", "milestone_releases"]
    )
    scored = filled.withColumn(
        "weighted_pressure",
        weighted_score(
            F.col("total_releases"), F.col("milestone_releases"),
            config.MILESTONE_WEIGHT, config.BASE_WEIGHT,
        ).cast("long"),
    )
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(-(rows - 1), 0)
    return scored.withColumn(
        "rolling_3m_pressure", round_half_even(F.avg(F.col("weighted_pressure")).over(w), 2)
    ).select(*keys, *PRESSURE_COLUMNS)


def monthly_pressure(releases: DataFrame) -> DataFrame:
    """The 75-month release pressure series, in month order."""
    return gap_free_pressure(monthly_counts(releases)).orderBy("month")


def monthly_pressure_by(releases: DataFrame, key: Column, name: str) -> DataFrame:
    """One gap-free pressure series per value of ``key`` (null is its own series)."""
    keyed = releases.withColumn(name, key)
    return gap_free_pressure(monthly_counts(keyed, [name]), [name])


def monthly_pressure_by_domain(releases: DataFrame) -> DataFrame:
    return monthly_pressure_by(releases, F.col("domain_simplified"), "domain_simplified")


def monthly_pressure_by_accessibility(releases: DataFrame) -> DataFrame:
    return monthly_pressure_by(releases, F.col("model_accessibility"), "model_accessibility")


def monthly_pressure_by_names(releases: DataFrame, source: str, name: str) -> DataFrame:
    """One series per distinct trimmed name of a comma-joined column.

    A release belongs to every distinct name on its row; a null list belongs
    to none.
    """
    keyed = explode_names(releases, source, name)
    return gap_free_pressure(monthly_counts(keyed, [name]), [name])


def monthly_pressure_by_organization(releases: DataFrame) -> DataFrame:
    return monthly_pressure_by_names(releases, "organization", "organization")


def monthly_pressure_by_org_category(releases: DataFrame) -> DataFrame:
    return monthly_pressure_by_names(releases, "organization_categorization", "category")


def pressure_rank_order() -> list[Column]:
    """Highest pressure first; the earlier month wins a tie."""
    return [F.col("weighted_pressure").desc(), F.col("month").asc()]


def top_pressure_months(pressure: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` months with the highest weighted pressure, ranked 1..k."""
    best = top_k(pressure, pressure_rank_order(), k)
    return best.select(
        "rank", "month", "weighted_pressure", "milestone_releases", "total_releases"
    ).orderBy("rank")


def top_pressure_months_by_domain(pressure_by_domain: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Each domain's ``k`` months with the highest weighted pressure."""
    best = top_k_per_group(pressure_by_domain, ["domain_simplified"], pressure_rank_order(), k)
    return best.select("domain_simplified", "rank", "month", "weighted_pressure")


def yearly_pressure(pressure: DataFrame) -> DataFrame:
    """Calendar months, counts and pressure summed per calendar year."""
    return (
        pressure.groupBy(F.year("month").cast("long").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("total_releases").cast("long").alias("total_releases"),
            F.sum("milestone_releases").cast("long").alias("milestone_releases"),
            F.sum("weighted_pressure").cast("long").alias("weighted_pressure"),
        )
        .orderBy("year")
    )


def domain_pressure_share(pressure_by_domain: DataFrame) -> DataFrame:
    """Each domain's share of its month's weighted pressure, in percent.

    The month total is a window sum over the month's domain rows, of which
    there is one per simplified domain, so each window partition is a
    handful of rows. A month without releases has a null share.
    """
    total = F.sum("weighted_pressure").over(Window.partitionBy("month"))
    return pressure_by_domain.select(
        "month", "domain_simplified", "weighted_pressure", total.cast("long").alias("month_pressure"),
    ).withColumn(
        "share_pct",
        round_half_even(
            F.try_divide(F.col("weighted_pressure") * F.lit(100.0), F.col("month_pressure")), 2
        ),
    )
