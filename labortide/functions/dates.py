"""Date helpers: ISO parsing, month truncation and month calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits; \z so a trailing newline fails.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else (junk, impossible days) is null."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def month_spine_column(start: dt.date, end: dt.date) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
