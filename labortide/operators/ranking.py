"""Top-k and argmax with explicit tie-breakers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows, so only k rows per task reach one place.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("long"))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with rank 1..k.

    Spark plans a ``WindowGroupLimit`` below the window, which drops rows
    beyond rank k before and after the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def argmax_per_group(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    tie_breaker: Sequence[str],
    carry: Sequence[str],
    metric_col: str = "metric",
    value_col: str = "value",
) -> DataFrame:
    """For each group and metric, the row with the largest non-null metric.

    Rows are unpivoted to one per metric (a narrow transform), nulls dropped,
    then each (group, metric) keeps the minimum of a struct that starts with
    the negated value, followed by the ascending tie-breaker columns. That is
    an ordinary aggregate with a partial step before the shuffle, so a very
    large group is reduced in every task instead of sorted in one. Ties go to
    the smallest tie-breaker; a metric with no non-null value gives no row.
    """
    rest = [c for c in carry if c not in tie_breaker]
    stacked = df.select(
        *[F.col(c) for c in by],
        *[F.col(c) for c in tie_breaker],
        *[F.col(c) for c in rest],
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in metrics])
        ).alias("_mv"),
    )
    stacked = stacked.select(
        "*", F.col("_mv.m").alias(metric_col), F.col("_mv.v").alias(value_col)
    ).drop("_mv").where(F.col(value_col).isNotNull())
    best = stacked.groupBy(*by, metric_col).agg(
        F.min(
            F.struct(
                (-F.col(value_col)).alias("_neg"),
                *[F.col(c) for c in tie_breaker],
                *[F.col(c) for c in rest],
                F.col(value_col),
            )
        ).alias("_best")
    )
    return best.select(
        *[F.col(c) for c in by],
        F.col(metric_col),
        *[F.col(f"_best.{c}").alias(c) for c in carry],
        F.col(f"_best.{value_col}").alias(value_col),
    )
