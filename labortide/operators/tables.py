"""Headers, missing columns and conditions on trimmed text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.functions.text import trim_text


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names; case is unchanged."""
    return df.toDF(*[c.strip() for c in df.columns])


def with_columns_as(df: DataFrame, cols: Sequence[str], dtype: str = "string") -> DataFrame:
    """Project ``cols`` in order, adding any that are absent as typed nulls."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(dtype).alias(c) for c in cols]
    )


def trimmed_equals(conditions: Mapping[str, str]) -> Column:
    """All columns equal their value after trimming (case-sensitive)."""
    return reduce(
        lambda a, b: a & b,
        [trim_text(F.col(c)) == F.lit(v) for c, v in conditions.items()],
        F.lit(True),
    )
