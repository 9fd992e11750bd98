"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, b = as_multiset(actual), as_multiset(expected)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in the result, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} rows only expected, e.g. {list(only_b)[:3]}"
    )
