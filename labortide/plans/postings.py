"""Postings indexes: the wide sector table with groups and example titles,
the national series, rolling means and delivery checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import map_labels, parse_date_lenient, round_half_even
from labortide.operators.lookup import lookup_with_fallback
from labortide.operators.reshape import lookup_last_wins, pivot_first

CELL = ("date", "market", "display_name")
PIVOT_COLUMNS = {
    config.NEW_POSTINGS: "new_postings_index",
    config.TOTAL_POSTINGS: "total_postings_index",
}
SECTOR_POSTINGS_COLUMNS = (
    "date", "market", "display_name", "new_postings_index", "total_postings_index",
    "sector_group", "job_titles",
)
NATIONAL_COLUMNS = ("date", "market", "new_postings_SA", "new_postings_NSA")


def kept_sectors() -> list[str]:
    return [name for name, _ in config.SECTOR_GROUPS]


def dated_postings(postings: DataFrame) -> DataFrame:
    """Postings rows with a real ``yyyy-MM-dd`` date, the date parsed."""
    return postings.withColumn("date", parse_date_lenient(F.col("date"))).where(F.col("date").isNotNull())


def postings_pivot(postings: DataFrame, sectors: Sequence[str] | None = None) -> DataFrame:
    """Wide new and total index per (date, market, sector).

    Each cell takes its first non-null value by ``row_no``. The allow-list is
    an exact ``IN`` filter that reaches the Parquet scan; the pivot is one
    hash aggregate on the cell keys with a partial step before the shuffle.
    """
    df = postings
    if sectors is not None:
        df = df.where(F.col("display_name").isin(list(sectors)))
    df = dated_postings(df)
    return pivot_first(df, list(CELL), "variable", "postings_index", PIVOT_COLUMNS, "row_no")


def postings_pivot_all_sectors(postings: DataFrame) -> DataFrame:
    return postings_pivot(postings, None)


def sector_titles_resolved(titles: DataFrame) -> DataFrame:
    """Example titles of each kept sector: its own entry, else one alias hop.

    A sector listed more than once takes its highest-``row_no`` entry. The
    result has exactly one row per kept sector, which is what lets the
    postings table broadcast it.
    """
    spark = titles.sparkSession
    latest = lookup_last_wins(titles, "sector", "job_titles", "row_no")
    sectors = spark.createDataFrame([(s,) for s in kept_sectors()], "display_name string")
    return lookup_with_fallback(
        sectors, latest, "display_name", "sector", "job_titles", config.TITLE_ALIASES,
        source_col="title_source",
    )


def sector_postings(postings: DataFrame, titles: DataFrame) -> DataFrame:
    """Wide daily index per market and kept sector, with group and titles."""
    wide = postings_pivot(postings, kept_sectors())
    resolved = sector_titles_resolved(titles).select("display_name", "job_titles")
    return (
        wide.join(F.broadcast(resolved), "display_name", "left")
        .withColumn("sector_group", map_labels(F.col("display_name"), config.SECTOR_GROUPS))
        .select(*SECTOR_POSTINGS_COLUMNS)
    )


def national_postings(aggregate: DataFrame) -> DataFrame:
    """The national new-postings series; a bad date is kept as null.

    A filter and a projection only, so it runs inside the scan's stage with
    no shuffle.
    """
    return aggregate.where(F.col("variable") == F.lit(config.NEW_POSTINGS)).select(
        parse_date_lenient(F.col("date")).alias("date"),
        "market",
        F.col("postings_index_sa").alias("new_postings_SA"),
        F.col("postings_index_nsa").alias("new_postings_NSA"),
    )


def rolling_postings_index(sector: DataFrame, rows: int = config.ROLLING_ROWS) -> DataFrame:
    """Trailing mean of the new-postings index over each series' last rows.

    A series is one (market, sector); its length is bounded by the calendar,
    so the window's partitions stay small however many markets are added.
    """
    w = Window.partitionBy("market", "display_name").orderBy("date").rowsBetween(-(rows - 1), 0)
    return sector.select(
        "date", "market", "display_name", "new_postings_index",
        round_half_even(F.avg("new_postings_index").over(w), 2).alias("rolling_3_new_postings"),
    )


def postings_cell_conflicts(postings: DataFrame) -> DataFrame:
    """Cells delivered more than once, the values they disagree on, and which wins.

    Rows are dealt by cell once, which serves the count of distinct values too.
    """
    cell = ["date", "market", "display_name", "variable"]
    has_value = F.col("postings_index").isNotNull()
    valued_order = F.when(has_value, F.col("row_no"))
    return (
        postings.select(*cell, "postings_index", "row_no")
        .repartition(*cell)
        .groupBy(*cell)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("postings_index").alias("distinct_values"),
            F.min_by("postings_index", valued_order).alias("first_value"),
            F.max_by("postings_index", valued_order).alias("last_value"),
        )
        .where(F.col("rows") > 1)
    )


def postings_date_rejects(postings: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Rows of both postings tables whose date is null or not a real day."""
    bad = parse_date_lenient(F.col("date")).isNull()
    by_sector = postings.where(bad).select(
        F.lit("postings_by_sector").alias("source_table"), "row_no", "date", "market", "display_name", "variable"
    )
    national = aggregate.where(bad).select(
        F.lit("postings_aggregate").alias("source_table"),
        F.lit(None).cast("long").alias("row_no"),
        "date", "market",
        F.lit(None).cast("string").alias("display_name"),
        "variable",
    )
    return by_sector.unionByName(national)


def sector_postings_summary(sector: DataFrame) -> DataFrame:
    return sector.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("display_name").alias("distinct_sectors"),
        F.count_distinct("market").alias("distinct_markets"),
    )


def national_postings_summary(national: DataFrame) -> DataFrame:
    return national.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


YOY_TOLERANCE_DAYS = 31


def sector_postings_yoy(sector: DataFrame, tolerance_days: int = YOY_TOLERANCE_DAYS) -> DataFrame:
    """Each series' new-postings index against its value about a year earlier.

    The comparison value is the series' latest dated new-postings value whose
    date plus twelve months (``add_months``, so 29 February maps to
    28 February) falls on or before the row's date, and no more than
    ``tolerance_days`` before it. Postings dates are irregular, so an exact
    same-day match would rarely exist.

    An as-of lookup without a range join: every row also stands for its value
    twelve months on, and a running ``last(..., ignorenulls)`` per series carries
    the latest such value to each row. A series holds at most one row per date, so
    each window partition is bounded by the calendar, not by the data volume.
    """
    key = ["market", "display_name"]
    date, index = F.col("date"), F.col("new_postings_index")
    year_on = F.add_months(date, 12)
    prior = F.struct(year_on.alias("t"), date.alias("prior_date"), index.alias("prior_new_postings_index"))

    def entry(t: Column, current: bool, prior: Column) -> Column:
        return F.struct(
            t.alias("_t"), F.lit(current).alias("_current"), date.alias("date"),
            index.alias("new_postings_index"), prior.alias("_prior"),
        )

    earlier = F.when(index.isNotNull(), entry(year_on, False, prior))
    current = entry(date, True, F.when(F.lit(False), prior))
    w = (
        Window.partitionBy(*key)
        .orderBy("_t", "_current", "date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        sector.select(*key, F.inline(F.array_compact(F.array(current, earlier))))
        .withColumn("_last", F.last("_prior", ignorenulls=True).over(w))
        .where(F.col("_current"))
    )
    in_reach = F.col("_last.t") >= F.date_sub(F.col("date"), tolerance_days)
    prior_value = F.when(in_reach, F.col("_last.prior_new_postings_index"))
    change = F.when(
        prior_value != F.lit(0.0),
        (F.col("new_postings_index") - prior_value) / prior_value * F.lit(100.0),
    )
    return carried.select(
        "date", *key, "new_postings_index",
        F.when(in_reach, F.col("_last.prior_date")).alias("prior_date"),
        prior_value.alias("prior_new_postings_index"),
        round_half_even(change, 2).alias("yoy_change_pct"),
    )
