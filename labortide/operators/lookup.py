"""Lookups against small dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_with_fallback(
    keys: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    value: str,
    aliases: Sequence[tuple[str, str]],
    source_col: str | None = None,
) -> DataFrame:
    """Attach ``value`` from ``dim`` by direct match, else by one alias hop.

    A direct hit wins even when its value is null (a present key with an empty
    cell does not fall back); aliases do not chain. ``dim`` must hold at most
    one row per key (see ``lookup_last_wins``). Both joins are left joins, so
    the row count of ``keys`` is kept.
    """
    spark: SparkSession = keys.sparkSession
    alias_df = spark.createDataFrame(list(aliases), f"{key} string, _alias string")
    d = dim.select(
        F.col(dim_key).alias("_dk"), F.col(value).alias("_dv"), F.lit(True).alias("_hit")
    )
    a = dim.select(
        F.col(dim_key).alias("_ak"), F.col(value).alias("_av"), F.lit(True).alias("_ahit")
    )
    out = (
        keys.join(alias_df, key, "left")
        .join(d, F.col(key) == F.col("_dk"), "left")
        .join(a, F.col("_alias") == F.col("_ak"), "left")
    )
    direct = F.coalesce(F.col("_hit"), F.lit(False))
    aliased = F.coalesce(F.col("_ahit"), F.lit(False))
    cols = [c for c in keys.columns]
    result = out.select(
        *cols,
        F.when(direct, F.col("_dv")).when(aliased, F.col("_av")).alias(value),
        *(
            [F.when(direct, F.lit("direct")).when(aliased, F.lit("alias")).alias(source_col)]
            if source_col
            else []
        ),
    )
    return result
