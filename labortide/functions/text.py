"""Text helpers: trimming, keyword flags, first-match classification, labels."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the characters Python's str.strip() treats
# as white space (ASCII controls 0x09-0x0D and 0x1C-0x1F, space, next line,
# no-break space and the Unicode space separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove white space (tabs, no-break spaces, Unicode spaces) at both ends.

    ``F.trim`` only strips ASCII spaces; ``btrim`` with an explicit character
    set covers everything ``str.strip()`` would. Null stays null.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def keyword_flag(c: Column | str, keywords: Iterable[str]) -> Column:
    """True when the text contains any keyword as a substring, ignoring case.

    Keywords are matched literally (quoted), unanchored, with no Unicode
    normalisation. A null text gives false.
    """
    pattern = "(?iu)(?:" + "|".join(re.escape(k) for k in keywords) + ")"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def classify_first_match(
    c: Column | str, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """Label of the first rule whose substring occurs in the text (case-sensitive).

    A null text or no match gives ``default``.
    """
    col = _col(c)
    expr = None
    for needle, label in rules:
        cond = col.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def map_labels(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Look a key up in a literal table; a miss (or a null key) gives null."""
    flat = []
    for key, value in pairs:
        flat.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*flat), _col(c))


def split_names(c: Column | str, sep: str = ",") -> Column:
    """Distinct, trimmed, non-empty names of a separator-joined text, case kept.

    A null text gives an empty array.
    """
    parts = F.transform(F.split(_col(c), re.escape(sep)), trim_text)
    parts = F.array_distinct(F.filter(parts, lambda x: x != F.lit("")))
    return F.coalesce(parts, F.array().cast("array<string>"))
