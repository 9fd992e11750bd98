"""DataFrame operators on small rows built here, checked against plain Python.

The rows include nulls, repeated keys and ties, which is where each
operator's rule matters.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from labortide.operators.lookup import lookup_with_fallback
from labortide.operators.ranking import argmax_per_group, top_k, top_k_per_group
from labortide.operators.reshape import lookup_last_wins, pivot_first
from labortide.operators.series import baseline_join, fill_periods, growth_columns
from labortide.operators.tables import trim_headers, with_columns_as
from tests.compare import assert_same_rows


def test_pivot_first_takes_first_non_null_by_order(spark):
    rows = [
        ("a", "2024-01", "new", 5.0, 3),
        ("a", "2024-01", "new", 4.0, 1),  # earlier delivery wins
        ("a", "2024-01", "total", None, 0),  # null skipped
        ("a", "2024-01", "total", 9.0, 2),
        ("a", "2024-01", "other", 1.0, 0),  # not an output column
        ("b", "2024-01", "other", 1.0, 0),  # only other variables: dropped
        ("c", "2024-02", "total", None, 5),  # only nulls: dropped
    ]
    df = spark.createDataFrame(rows, "k string, d string, var string, val double, ord int")
    out = pivot_first(df, ["k", "d"], "var", "val", {"new": "n", "total": "t"}, "ord")
    assert out.columns == ["k", "d", "n", "t"]
    assert_same_rows(out.collect(), [("a", "2024-01", 4.0, 9.0)])
    kept = pivot_first(df, ["k", "d"], "var", "val", {"new": "n", "total": "t"}, "ord", drop_empty=False)
    assert kept.count() == 3


def test_pivot_first_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        val = None if rng.random() < 0.2 else float(rng.randint(0, 50))
        rows.append((rng.choice("xyz"), rng.randint(1, 6), rng.choice(["new", "total", "junk"]), val, i))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, d int, var string, val double, ord int")
    got = pivot_first(df, ["k", "d"], "var", "val", {"new": "n", "total": "t"}, "ord").collect()
    first = defaultdict(dict)
    for k, d, var, val, order in sorted(rows, key=lambda r: r[4]):
        if var in ("new", "total") and val is not None:
            first[(k, d)].setdefault(var, val)
    expected = [(k, d, v.get("new"), v.get("total")) for (k, d), v in first.items()]
    assert_same_rows(got, expected)


def test_lookup_last_wins_keeps_latest_even_if_null(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", None, 2), ("b", "y", 1), ("b", "z", 3)], "k string, v string, o int"
    )
    assert_same_rows(lookup_last_wins(df, "k", "v", "o").collect(), [("a", None), ("b", "z")])


def test_lookup_with_fallback_one_hop_and_direct_null(spark):
    keys = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), (None,)], "sector string")
    dim = spark.createDataFrame(
        [("A", "a titles"), ("B", None), ("E", "e titles"), ("F", "f titles")], "s string, titles string"
    )
    # B has a row with no titles: it must not fall back. C aliases to E.
    # D aliases to G, which aliases to F: aliases do not chain.
    aliases = [("B", "F"), ("C", "E"), ("D", "G"), ("G", "F")]
    out = lookup_with_fallback(keys, dim, "sector", "s", "titles", aliases, source_col="source")
    assert out.columns == ["sector", "titles", "source"]
    assert_same_rows(
        out.collect(),
        [
            ("A", "a titles", "direct"),
            ("B", None, "direct"),
            ("C", "e titles", "alias"),
            ("D", None, None),
            (None, None, None),
        ],
    )


def test_top_k_ties_broken_by_order(spark):
    df = spark.createDataFrame([(m, s) for m, s in [(1, 5.0), (2, 9.0), (3, 9.0), (4, None), (5, 1.0)]], "m int, s double")
    out = top_k(df, [F.col("s").desc_nulls_last(), F.col("m").asc()], 3)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(2, 9.0, 1), (3, 9.0, 2), (1, 5.0, 3)]


def test_top_k_per_group(spark):
    rows = [("a", i, float(i % 3)) for i in range(6)] + [("b", 0, 1.0)]
    df = spark.createDataFrame(rows, "g string, m int, s double")
    out = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("m").asc()], 2)
    assert_same_rows(out.collect(), [("a", 2, 2.0, 1), ("a", 5, 2.0, 2), ("b", 0, 1.0, 1)])


def test_argmax_per_group_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        rows.append(
            (
                rng.choice(["g1", "g2", "g3"]),
                f"code{rng.randint(0, 40):02d}",
                None if rng.random() < 0.3 else float(rng.randint(0, 9)),
                None if rng.random() < 0.3 else float(rng.randint(0, 9)),
            )
        )
    rows.append(("g4", "code00", None, None))  # group with no values: no rows
    df = spark.createDataFrame(rows, "g string, code string, x double, y double")
    got = argmax_per_group(df, ["g"], ["x", "y"], ["code"], ["code"]).collect()
    best = {}
    for g, code, x, y in rows:
        for metric, v in (("x", x), ("y", y)):
            if v is None:
                continue
            cur = best.get((g, metric))
            if cur is None or (-v, code) < (-cur[1], cur[0]):
                best[(g, metric)] = (code, v)
    expected = [(g, m, code, v) for (g, m), (code, v) in best.items()]
    assert_same_rows(got, expected)


def test_fill_periods_completes_every_series(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    rows = [("a", feb, 4), ("b", dt.date(2025, 1, 1), 9), ("c", None, 1), (None, jan, 2)]
    counts = spark.createDataFrame(rows, "k string, month date, n int")
    months = F.array(*map(F.lit, (jan, feb, mar)))
    found = fill_periods(counts, ["k"], "month", months, ["n"])
    held = {(k, m): n for k, m, n in rows}
    assert_same_rows(found.collect(), [(k, m, held.get((k, m), 0)) for k, _, _ in rows for m in (jan, feb, mar)])
    whole = fill_periods(counts.where("false"), [], "month", months, ["n"])
    assert_same_rows(whole.collect(), [(jan, 0), (feb, 0), (mar, 0)])


def test_baseline_join_missing_and_repeated_base(spark):
    rows = [("a", 2020, 100.0), ("a", 2021, 110.0), ("b", 2021, 50.0), ("c", 2020, 0.0), ("c", 2020, 10.0), ("c", 2021, 20.0)]
    df = spark.createDataFrame(rows, "k string, y int, v double")
    out = growth_columns(baseline_join(df, ["k"], "y", 2020, ["v"]), [("v", "g")]).select("k", "y", "g")
    expected = [("a", 2020, 0.0), ("a", 2021, 10.0), ("b", 2021, None)]
    # c has two base rows (0.0 and 10.0): every c row pairs with both, and a
    # zero base gives no growth.
    for y, v in [(2020, 0.0), (2020, 10.0), (2021, 20.0)]:
        for base in (0.0, 10.0):
            expected.append(("c", y, None if base == 0.0 else round((v - base) / base * 100, 2)))
    assert_same_rows(out.collect(), expected)


def test_header_and_column_helpers(spark):
    df = spark.createDataFrame([(1, 2)], "` a ` int, `b\t` int")
    assert trim_headers(df).columns == ["a", "b"]
    assert with_columns_as(trim_headers(df), ["b", "z"]).columns == ["b", "z"]
