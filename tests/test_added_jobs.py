"""The as-of year-over-year lookup, the lagged correlation and the domain
shares, checked against brute-force Python on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from labortide.plans import overlays, postings, pressure
from tests.compare import assert_same_rows

D = dt.date
SECTOR_SCHEMA = (
    "date date, market string, display_name string, new_postings_index double, "
    "total_postings_index double"
)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def yoy_brute(rows, tolerance=31):
    out = []
    for date, market, name, value, _ in rows:
        best = None
        for d2, m2, n2, v2, _ in rows:
            if (m2, n2) != (market, name) or v2 is None:
                continue
            t = add_months(d2, 12)
            if t <= date and t >= date - dt.timedelta(days=tolerance):
                if best is None or d2 > best[0]:
                    best = (d2, v2)
        prior_date, prior = best if best else (None, None)
        change = None
        if prior not in (None, 0.0) and value is not None:
            change = float(np.rint((value - prior) / prior * 100.0 * 100.0) / 100.0) + 0.0
        out.append((date, market, name, value, prior_date, prior, change))
    return out


def test_yoy_as_of_lookup(spark):
    rows = [
        # Series A: a leap day, a later value for the same shifted day, a zero base.
        (D(2024, 2, 28), "US", "A", 100.0, None),
        (D(2024, 2, 29), "US", "A", 110.0, None),
        (D(2024, 6, 1), "US", "A", 0.0, None),
        (D(2024, 9, 1), "US", "A", None, 5.0),
        (D(2025, 2, 28), "US", "A", 121.0, None),
        (D(2025, 3, 30), "US", "A", 99.0, None),
        (D(2025, 3, 31), "US", "A", 98.0, None),
        (D(2025, 6, 1), "US", "A", 50.0, None),
        (D(2025, 9, 2), "US", "A", 70.0, None),
        # Series B in another market: nothing from series A may leak in.
        (D(2025, 2, 28), "CA", "A", 80.0, None),
        (D(2024, 1, 15), "CA", "B", 40.0, None),
        (D(2025, 1, 15), "CA", "B", None, 1.0),
        (D(2025, 2, 14), "CA", "B", 44.0, None),
        (D(2025, 2, 16), "CA", "B", 46.0, None),
    ]
    df = spark.createDataFrame(rows, SECTOR_SCHEMA)
    result = postings.sector_postings_yoy(df)
    assert result.columns == [
        "date", "market", "display_name", "new_postings_index", "prior_date",
        "prior_new_postings_index", "yoy_change_pct",
    ]
    expected = yoy_brute(rows)
    assert_same_rows(result.collect(), expected)
    got = {(r.date, r.market, r.display_name): r for r in result.collect()}
    leap = got[(D(2025, 2, 28), "US", "A")]
    assert leap.prior_date == D(2024, 2, 29) and leap.yoy_change_pct == 10.0
    assert got[(D(2025, 6, 1), "US", "A")].yoy_change_pct is None  # base value 0
    assert got[(D(2025, 2, 16), "CA", "B")].prior_date is None  # 32 days back
    assert got[(D(2025, 2, 14), "CA", "B")].prior_date == D(2024, 1, 15)


def test_lag_correlation_matches_numpy(spark):
    months = [add_months(D(2020, 2, 1), i) for i in range(75)]
    rng = np.random.default_rng(7)
    score = rng.integers(0, 20, size=75)
    calendar = spark.createDataFrame(
        [(m, int(s)) for m, s in zip(months, score)], "month date, weighted_pressure long"
    )
    series = {
        ("US", "A"): {m: float(v) for m, v in zip(months[5:60], rng.normal(100, 10, 55))},
        ("US", "B"): {m: 3.0 for m in months[:30]},  # constant: no correlation
        ("CA", "A"): {months[0]: 1.0, months[1]: 2.0},  # too short
    }
    monthly = spark.createDataFrame(
        [(mk, nm, m, v) for (mk, nm), s in series.items() for m, v in s.items()],
        "market string, display_name string, month date, mean_new_postings_index double",
    )
    result = overlays.postings_pressure_lag_correlation(monthly, calendar, max_lag=3)
    by_month = dict(zip(months, score))
    expected = []
    for (mk, nm), s in series.items():
        for lag in range(4):
            pairs = [
                (v, float(by_month[p]))
                for m, v in s.items()
                for p in months
                if add_months(p, lag) == m
            ]
            if not pairs:
                continue  # no shared month: the series has no row at this lag
            x = np.array([a for a, _ in pairs])
            y = np.array([b for _, b in pairs])
            corr = None
            if len(pairs) >= 3 and x.min() < x.max() and y.min() < y.max():
                corr = float(np.corrcoef(x, y)[0, 1])
            expected.append((mk, nm, lag, len(pairs), corr))
    actual = {(r[0], r[1], r[2]): r for r in result.collect()}
    assert len(actual) == len(expected)
    for mk, nm, lag, n, corr in expected:
        row = actual[(mk, nm, lag)]
        assert row.n_months == n
        if corr is None:
            assert row.correlation is None
        else:
            assert math.isclose(row.correlation, corr, rel_tol=1e-9, abs_tol=1e-12)


def test_domain_shares_sum_to_hundred(spark):
    rows = [
        (D(2020, 2, 1), "Language", 3), (D(2020, 2, 1), "Video", 1), (D(2020, 2, 1), "Other", 0),
        (D(2020, 3, 1), "Language", 0), (D(2020, 3, 1), "Video", 0), (D(2020, 3, 1), "Other", 0),
    ]
    df = spark.createDataFrame(rows, "month date, domain_simplified string, weighted_pressure long")
    result = pressure.domain_pressure_share(df)
    assert_same_rows(
        result.collect(),
        [
            (D(2020, 2, 1), "Language", 3, 4, 75.0),
            (D(2020, 2, 1), "Video", 1, 4, 25.0),
            (D(2020, 2, 1), "Other", 0, 4, 0.0),
            (D(2020, 3, 1), "Language", 0, 0, None),
            (D(2020, 3, 1), "Video", 0, 0, None),
            (D(2020, 3, 1), "Other", 0, 0, None),
        ],
    )
