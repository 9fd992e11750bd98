"""Helpers for nested column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside its lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
