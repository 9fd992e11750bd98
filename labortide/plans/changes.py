"""What changed between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of either version, with its copies ``before`` and ``after`` in a struct ``copies``.

    Nulls equal each other. Both versions are counted in one aggregate, so equal
    rows are reduced to one before they are shuffled.
    """
    def counted(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(F.struct(*rows.columns).alias("row"), F.lit(old).alias("old"))

    both = counted(before, 1).unionByName(counted(after, 0))
    return both.groupBy("row").agg(
        F.struct(F.sum("old").alias("before"), F.sum(1 - F.col("old")).alias("after")).alias("copies")
    )


def added_and_removed(changes: DataFrame) -> DataFrame:
    """The rows of ``row_changes`` that differ in number, with ``added`` (negative: removed) copies."""
    added = F.col("copies.after") - F.col("copies.before")
    return changes.select("row.*", added.alias("added")).where("added != 0")


def change_counts(changes: DataFrame, name: str) -> DataFrame:
    """One row: how many rows a table had and has, and how many were kept, added and removed."""
    old, new = F.col("copies.before"), F.col("copies.after")
    sums = changes.agg(
        *[F.coalesce(F.sum(x), F.lit(0)).alias(n) for n, x in (("rows_before", old), ("rows_after", new), ("kept", F.least(old, new)))]
    )
    return sums.select(
        F.lit(name).alias("table_name"), "rows_before", "rows_after", "kept",
        (F.col("rows_after") - F.col("kept")).alias("added"), (F.col("rows_before") - F.col("kept")).alias("removed"),
    )
