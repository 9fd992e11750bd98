"""Numeric helpers: guarded text-to-number, growth, rounding and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from labortide.functions.text import trim_text

# A plain number: optional sign, digits, optional fraction, optional exponent.
# Spark's own cast also accepts "NaN", "Infinity", "12d" and "12f"; this
# guard keeps those (and "3,010", "1_000", "12e") out.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_numeric(c: Column | str) -> Column:
    """Text to double after trimming; sentinels and junk become null, never 0."""
    t = trim_text(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def numeric_category(c: Column | str, sentinels: Iterable[str]) -> Column:
    """Classify a cell as null, number, one of the sentinels, or junk."""
    t = trim_text(_col(c))
    expr = F.when(t.isNull(), F.lit("null")).when(t.rlike(PLAIN_NUMBER_PATTERN), F.lit("number"))
    for s in sentinels:
        expr = expr.when(t == F.lit(s), F.lit(s))
    return expr.otherwise(F.lit("junk"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round the double value times 10^digits half to even, then scale back.

    ``F.round`` rounds half up and ``F.bround`` works in decimal, so both can
    differ from binary rounding; ``rint`` rounds the scaled double half to
    even. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_change(value: Column | str, base: Column | str) -> Column:
    """(value - base) / base * 100; null when either side is null or base is 0."""
    v, b = _col(value), _col(base)
    return F.when(b != F.lit(0.0), (v - b) / b * F.lit(100.0))


def weighted_score(total: Column | str, flagged: Column | str, flag_weight: int, base_weight: int) -> Column:
    """flagged * flag_weight + (total - flagged) * base_weight."""
    t, f = _col(total), _col(flagged)
    return f * F.lit(flag_weight) + (t - f) * F.lit(base_weight)


def format_percent(c: Column | str, digits: int = 1) -> Column:
    """Signed percent label such as ``+17.0%`` or ``-6.7%``, rounded half to even."""
    rounded = round_half_even(_col(c), digits)
    return F.format_string(f"%+.{digits}f%%", rounded)


def compound_rate(value: Column | str, base: Column | str, periods: Column | str) -> Column:
    """Compound growth per period in percent: ((value / base) ** (1 / periods) - 1) * 100.

    Null unless value, base and periods are all positive (a negative ratio has
    no real root, and zero periods has no rate).
    """
    v, b, n = _col(value), _col(base), _col(periods).cast("double")
    defined = (v > F.lit(0.0)) & (b > F.lit(0.0)) & (n > F.lit(0.0))
    return F.when(defined, (F.pow(v / b, F.lit(1.0) / n) - F.lit(1.0)) * F.lit(100.0))
