"""Data-quality reports: null shares, sparse columns, repeats and the
per-output existence report.

Every profile is one aggregate over its table (a partial aggregate per task
and a single-row final step), so a table is read once however many columns
it has; the per-column figures are then unfolded from that one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import round_half_even
from labortide.sources.storage import exists

PROFILE_COLUMNS = ("table_name", "row_count", "min_date", "max_date", "sparse_columns")
REPORT_COLUMNS = (
    "table_name", "exists", "row_count", "min_date", "max_date", "sparse_columns", "all_present",
)


def _null_count_name(i: int) -> str:
    return f"_nulls_{i}"


def _profile_aggregates(df: DataFrame, date: Column | None) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if date is not None:
        aggs += [F.min(date).alias("min_date"), F.max(date).alias("max_date")]
    else:
        aggs += [F.lit(None).cast("date").alias("min_date"), F.lit(None).cast("date").alias("max_date")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(_null_count_name(i)) for i, c in enumerate(df.columns)]
    return aggs


def _shares(df: DataFrame) -> Column:
    """Array of (column_name, null_share) structs from a profile row."""
    rows = F.col("row_count")
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(rows > 0, F.col(_null_count_name(i)) / rows).alias("null_share"),
            )
            for i, c in enumerate(df.columns)
        ]
    )


def sparse_label(shares: Column, threshold: float = config.SPARSE_THRESHOLD) -> Column:
    """``name:p%`` for each column whose share is above ``threshold``.

    Names are in ascending order and joined by ``, ``; the percent is rounded
    half to even at one decimal. Null when no column is sparse.
    """
    sparse = F.array_sort(F.filter(shares, lambda s: s["null_share"] > F.lit(threshold)))
    labels = F.transform(
        sparse,
        lambda s: F.concat(
            s["column_name"], F.lit(":"),
            F.format_string("%.1f", round_half_even(s["null_share"] * F.lit(100.0), 1)),
            F.lit("%"),
        ),
    )
    return F.when(F.size(labels) > 0, F.array_join(labels, ", "))


def profile(
    df: DataFrame, table_name: str, date: Column | None = None,
    threshold: float = config.SPARSE_THRESHOLD,
) -> DataFrame:
    """One row: rows, date range (nulls skipped) and sparse columns of ``df``."""
    agg = df.agg(*_profile_aggregates(df, date))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.col("min_date").cast("date").alias("min_date"),
        F.col("max_date").cast("date").alias("max_date"),
        sparse_label(_shares(df), threshold).alias("sparse_columns"),
    )


def null_shares(df: DataFrame, table_name: str, threshold: float | None = None) -> DataFrame:
    """One row per column: its share of nulls (null for an empty table).

    With ``threshold``, a ``flagged`` column tells whether the share is
    strictly above it.
    """
    agg = df.agg(*_profile_aggregates(df, None))
    out = agg.select(F.explode(_shares(df)).alias("_s")).select(
        F.lit(table_name).alias("table_name"), "_s.column_name", "_s.null_share"
    )
    if threshold is not None:
        out = out.withColumn("flagged", F.coalesce(F.col("null_share") > F.lit(threshold), F.lit(False)))
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(df: DataFrame, table_name: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct rows (nulls equal) and repeats of a table.

    Rows are told apart by 128 bits of hashes over all their columns, which every
    task folds before the shuffle, so wide rows cost no more there than narrow ones.
    """
    cols = [F.col(f"`{c}`") for c in df.columns if c not in set(ignore)]
    nulls = F.array(*[c.isNull() for c in cols])  # hashes skip null values
    hashes = [F.xxhash64(F.lit(seed), nulls, *cols).alias(f"_h{seed}") for seed in (0, 1)]
    groups = df.groupBy(*hashes).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def path_is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (Spark's ``_SUCCESS`` marker).

    A folder left behind by a stopped job has no marker and counts as absent.
    Only file-system metadata is consulted; no data reaches the driver.
    """
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def quality_report(
    spark: SparkSession,
    outputs: Mapping[str, str],
    read,
    date_columns: Mapping[str, str] = config.OUTPUT_DATE_COLUMNS,
    threshold: float = config.SPARSE_THRESHOLD,
) -> DataFrame:
    """Per expected output: whether it was written, rows, date range, sparse columns.

    ``outputs`` maps each expected table to its folder and ``read(name, path)``
    reads a folder back. A missing or unfinished output gives a row with
    ``exists`` false and null metrics; the report goes on. ``all_present``
    depends on existence alone.
    """
    found = {name: path_is_complete(spark, path) for name, path in outputs.items()}
    all_present = all(found.values())
    rows = []
    for name, path in outputs.items():
        if found[name]:
            df = read(name, path)
            date = F.col(date_columns[name]) if name in date_columns else None
            prof = profile(df, name, date, threshold).select(
                "table_name", F.lit(True).alias("exists"), *PROFILE_COLUMNS[1:]
            )
        else:
            prof = spark.createDataFrame(
                [(name, False, None, None, None, None)],
                "table_name string, exists boolean, row_count bigint, min_date date, max_date date, "
                "sparse_columns string",
            )
        rows.append(prof.withColumn("all_present", F.lit(all_present)))
    return union_all(rows).select(*REPORT_COLUMNS)
