"""Column helpers on small rows built here, including awkward ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from labortide.functions import (
    classify_first_match,
    clean_numeric,
    compound_rate,
    format_percent,
    keyword_flag,
    map_labels,
    month_start,
    numeric_category,
    parse_date_lenient,
    percent_change,
    round_half_even,
    split_names,
    trim_text,
    weighted_score,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_trim_text_strips_unicode_white_space(spark):
    raw = [" a ", "\tb\n", "\xa0c　", "  ", None, "d e"]
    df = one_column(spark, raw)
    assert values_of(df, trim_text("v")) == [s.strip() if s is not None else None for s in raw]


def test_parse_date_lenient_accepts_only_real_iso_dates(spark):
    raw = ["2024-02-29", "2023-02-29", "2021-02-30", "2024-6-3", "2023/04/05", "", None, " 2024-01-01", "2024-01-01\n"]
    df = one_column(spark, raw)
    assert values_of(df, parse_date_lenient("v")) == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, None]


def test_month_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d date")
    assert values_of(df, month_start("d")) == [dt.date(2024, 2, 1), None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("81590", 81590.0),
        (" 81590\t", 81590.0),
        ("-2.5", -2.5),
        ("+5", 5.0),
        ("1e5", 100000.0),
        ("3,010", None),
        ("1_000", None),
        ("12e", None),
        ("NaN", None),
        ("Infinity", None),
        ("12d", None),
        ("#", None),
        ("*", None),
        ("**", None),
        ("", None),
        (None, None),
    ],
)
def test_clean_numeric(spark, text, expected):
    df = one_column(spark, [text])
    assert values_of(df, clean_numeric("v")) == [expected]


def test_numeric_category(spark):
    raw = ["12", " # ", "*", "**", "***", "n/a", None, "  "]
    df = one_column(spark, raw)
    got = values_of(df, numeric_category("v", ["#", "*", "**"]))
    assert got == ["number", "#", "*", "**", "junk", "junk", "null", "junk"]


def test_round_half_even_scales_then_rounds_the_double(spark):
    # Same rule as numpy.round: scale, round half to even, scale back.
    raw = [0.125, 0.375, 2.675, -0.001, 1.005, 0.05, 12345.675, None]
    df = one_column(spark, raw, "double")
    got = values_of(df, round_half_even("v", 2))
    assert got == [float(np.round(x, 2)) + 0.0 if x is not None else None for x in raw]
    assert str(got[3]) == "0.0"


def test_percent_change_guards_zero_and_null(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0), (1.0, None)], "v double, b double")
    got = values_of(df, percent_change("v", "b"))
    assert got[0] == pytest.approx(10.0)
    assert got[1:] == [None, None, None]


def test_compound_rate(spark):
    df = spark.createDataFrame(
        [(121.0, 100.0, 2), (100.0, 100.0, 4), (50.0, 100.0, 1), (1.0, 0.0, 2), (-1.0, 1.0, 2),
         (2.0, 1.0, 0), (None, 1.0, 1)],
        "v double, b double, n long",
    )
    got = values_of(df, compound_rate("v", "b", "n"))
    assert got[0] == pytest.approx(10.0)
    assert got[1] == pytest.approx(0.0)
    assert got[2] == pytest.approx(-50.0)
    assert got[3:] == [None, None, None, None]


def test_format_percent(spark):
    df = one_column(spark, [17.0, -6.66, 0.05, 0.0], "double")
    assert values_of(df, format_percent("v", 1)) == ["+17.0%", "-6.7%", "+0.0%", "+0.0%"]


def test_weighted_score(spark):
    df = spark.createDataFrame([(10, 2), (0, 0)], "t long, f long")
    assert values_of(df, weighted_score("t", "f", 3, 1)) == [14, 0]


def test_keyword_flag_is_case_insensitive_and_literal(spark):
    raw = ["gpt-4 turbo", "chatGPT", "GPT4", "o1-preview", "Llama 2", "a.b", None, "Claude 3.5"]
    df = one_column(spark, raw)
    got = values_of(df, keyword_flag("v", ["GPT-4", "ChatGPT", "o1", "Llama 2", "a+b", "Claude 3"]))
    assert got == [True, True, False, True, True, False, False, True]


def test_classify_first_match_is_ordered_and_case_sensitive(spark):
    rules = [("Language", "Language"), ("Vision", "Image/Vision"), ("Video", "Video")]
    raw = ["Language,Vision", "Vision,Video", "language", None, ""]
    df = one_column(spark, raw)
    assert values_of(df, classify_first_match("v", rules, "Other")) == ["Language", "Image/Vision", "Other", "Other", "Other"]


def test_map_labels_miss_is_null(spark):
    df = one_column(spark, ["11-0000", "99-0000", None])
    got = values_of(df, map_labels("v", [("11-0000", "Management")]))
    assert got == ["Management", None, None]


def test_split_names_trims_and_dedupes(spark):
    raw = ["OpenAI, Microsoft ,OpenAI", " , ", None, "Meta"]
    df = one_column(spark, raw)
    got = values_of(df, split_names("v"))
    assert got == [["OpenAI", "Microsoft"], [], [], ["Meta"]]


def test_functions_stay_in_generated_code(spark):
    df = one_column(spark, ["1"]).select(clean_numeric("v").alias("x"), trim_text(F.col("v")).alias("y"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
