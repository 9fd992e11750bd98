"""Analyses over several tables against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from labortide.plans import areas, effects
from labortide.sources.schemas import MONTHLY_PRESSURE, SECTOR_POSTINGS, WAGE_COLUMNS

MONTHS = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(1, 76)]


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert [x is None for x in found[key]] == [x is None for x in row], key
        assert [x or 0 for x in found[key]] == pytest.approx([x or 0 for x in row], rel=1e-8, abs=1e-7), key


def keyed(df, count):
    return {tuple(r)[:count]: tuple(r)[count:] for r in df.collect()}


@pytest.fixture(scope="module")
def pressure_rows():
    rng = random.Random(1)
    return [(m, 1, 0, rng.randint(0, 40), rng.randint(0, 4000) / 100) for m in MONTHS]


@pytest.fixture(scope="module")
def sector_rows():
    """Series of one to four sectors, some short, constant, null or outside the calendar."""
    rng = random.Random(2)
    groups = {"Accounting": "Business & Finance", "Marketing": "Business & Finance", "Project Management": "Management"}
    rows = []
    for market in ("US", "US-12345", "elsewhere"):
        for name, group in groups.items():
            level = rng.uniform(50, 150)
            for _ in range(rng.choice([3, 40, 400])):
                day = dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(2400))
                value = rng.choice([None, level, round(level + rng.gauss(0, 9), 2), round(level + rng.gauss(0, 9), 2)])
                rows.append((day, market, name, value, 1.0, group, None))
    short = [(MONTHS[i], "US", "Arts & Entertainment", float(i), None, "Arts & Media", None) for i in (3, 4)]
    nulls = [(MONTHS[9], "US", "Data & Analytics", None, 5.0, "Tech & Computing", None)]
    return list({r[:3]: r for r in rows + short + nulls}.values())


def test_pressure_effect_equals_a_plain_solver(spark, pressure_rows, sector_rows):
    month_of = {m: (i, rolling) for i, (m, *_, rolling) in enumerate(pressure_rows)}
    means = defaultdict(list)
    for day, market, name, value, _, group, _ in sector_rows:
        if value is not None and day.replace(day=1) in month_of:
            means[group, market, name, day.replace(day=1)].append(value)
    expected = {}
    for group in {key[0] for key in means}:
        rows = [(key[1:3], month_of[key[3]], fmean(v)) for key, v in means.items() if key[0] == group]
        series = sorted({r[0] for r in rows})
        x = np.array([[r[0] == s for s in series] + list(r[1]) for r in rows], float)
        y = np.array([r[2] for r in rows])
        trend = effect = error = None
        if np.linalg.matrix_rank(x) == x.shape[1]:
            fit = np.linalg.lstsq(x, y)[0]
            trend, effect = fit[-2:]
            freedom = len(rows) - len(series) - 2
            if freedom > 0:
                error = np.sqrt(((y - x @ fit) ** 2).sum() / freedom * np.linalg.inv(x.T @ x)[-1, -1])
        expected[group,] = (len(series), len(rows), effect, trend, error)
    assert expected["Arts & Media",][2:] == (None, None, None)
    sector, pressure = spark.createDataFrame(sector_rows, SECTOR_POSTINGS), spark.createDataFrame(pressure_rows, MONTHLY_PRESSURE)
    close(keyed(effects.pressure_effect_on_postings(sector.repartition(5), pressure), 1), expected)


def test_surges_look_at_the_months_around_them(spark, sector_rows):
    surges = [(MONTHS[i], 100 - i) for i in (0, 1, 20, 22, 74)]
    expected = {}
    for month, weight in surges:
        number = month.year * 12 + month.month
        for market, name in {r[1:3] for r in sector_rows}:
            sides = [[], []]
            for r in sector_rows:
                away = r[0].year * 12 + r[0].month - number
                if r[1:3] == (market, name) and r[3] is not None and 0 < abs(away) <= 3:
                    sides[away > 0].append(r[3])
            before, after = (fmean(s) if s else None for s in sides)
            change = (after - before) / before * 100 if before and after is not None else None
            expected[month, market, name] = (weight, before, after, change)
    frame = spark.createDataFrame(surges, "month date, weighted_pressure long")
    close(keyed(effects.pressure_surge_response(spark.createDataFrame(sector_rows, SECTOR_POSTINGS), frame), 3), expected)


def test_drawdown_takes_the_first_of_equal_falls_and_peaks(spark):
    series = {
        "tie": [5, 9, 4, 9, 4, 8, 9.5],
        "never falls": [1, 1, 2, None, 3],
        "never back": [7, 3, 6.5, 1],
        "back at the end": [None, 2, 8, 8, 2, 7, 8],
        "one day": [4],
        "nothing": [None],
    }
    rows = [(MONTHS[i], "US", s, None if v is None else float(v), 1.0, "g", None) for s, vs in series.items() for i, v in enumerate(vs)]
    none = (None,) * 5
    assert keyed(effects.postings_drawdown(spark.createDataFrame(rows, SECTOR_POSTINGS)), 2) == {
        ("US", "tie"): (5.0, MONTHS[1], 9.0, MONTHS[2], 4.0, MONTHS[3]),
        ("US", "never falls"): (0.0, *none),
        ("US", "never back"): (6.0, MONTHS[0], 7.0, MONTHS[3], 1.0, None),
        ("US", "back at the end"): (6.0, MONTHS[2], 8.0, MONTHS[4], 2.0, MONTHS[6]),
        ("US", "one day"): (0.0, *none),
    }


def wage_rows(spark, rows):
    """Workbook rows from (year, area, industry, level, code, jobs, wage)."""
    names = ("source_file", "AREA", "NAICS_TITLE", "O_GROUP", "OCC_CODE", "TOT_EMP", "A_MEAN")
    full = [dict(zip(names, (f"all_data_M_{r[0]}.xlsx", *r[1:]), strict=True)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in WAGE_COLUMNS) for r in full], ", ".join(f"{c} string" for c in WAGE_COLUMNS))


def test_pay_and_mix_add_up_to_the_change(spark):
    rng = random.Random(3)
    everywhere = ("Cross-industry", "detailed")
    rows = []
    for area in ("99", " 12345"):
        for code in ("11-1011", "11-1021 ", "13-2011", "15-1252", "15-1253", "15-1254", "51-1011"):
            for year in (2020, 2022, 2024):
                rows.append((year, area, *everywhere, code, str(rng.randint(1, 900)), str(rng.randint(30_000, 200_000))))
    rows += [rows[0], (2020, "99", *everywhere, "11-1011", "0", "1"), (2024, "99", *everywhere, "11-9999", "5", "5")]
    rows += [(y, "99", *everywhere, "27-1011", jobs, "9") for y, jobs in ((2020, "0"), (2024, "5"))]
    rows += [(y, "99", "Mining", "detailed", "13-2011", "9999", "1") for y in (2020, 2024)]
    rows += [(y, "99", "Cross-industry", "major", "13-0000", "9999", "1") for y in (2020, 2024)]
    labels = {"11": "Management", "13": "Business & Finance", "15": "Tech & Computing", "27": "Arts & Media"}
    cells = {}
    for year, area, industry, level, code, jobs, wage in rows:
        if (industry, level) == everywhere:
            old = cells.get((area.strip(), code.strip(), year), (0, 0))
            cells[area.strip(), code.strip(), year] = (max(old[0], int(jobs)), max(old[1], int(wage)))
    expected = {}
    for area in ("99", "12345"):
        for prefix, label in labels.items():
            both = [(v, cells.get((area, c, 2024))) for (a, c, y), v in cells.items() if a == area and y == 2020 and c[:2] == prefix]
            both = [(x, y) for x, y in both if y and x[0] and y[0]]
            if not both:
                continue
            sums = [sum(v[i][0] for v in both) for i in (0, 1)]
            shares = [[v[i][0] / sums[i] for v in both] for i in (0, 1)]
            pay = sum((s + t) / 2 * (y[1] - x[1]) for s, t, (x, y) in zip(*shares, both, strict=True))
            mix = sum((t - s) * (y[1] + x[1]) / 2 for s, t, (x, y) in zip(*shares, both, strict=True))
            first, last = (sum(s * v[i][1] for s, v in zip(shares[i], both, strict=True)) for i in (0, 1))
            assert pay + mix == pytest.approx(last - first)
            expected[area, label] = (len(both), first, last, pay, mix)
    assert len(expected) == 6
    found = keyed(areas.wage_change_decomposition(wage_rows(spark, rows)), 2)
    close(found, expected)
    assert found["99", "Business & Finance"][-1] == 0.0


def test_local_share_of_an_employment_change(spark):
    rows = [(2020, "99", "a", "A", 100.0), (2024, "99", "a", "A", 120.0), (2020, "99", "b", "B", 300.0), (2024, "99", "b", "B", 240.0)]
    rows += [(2020, "1", "a", "A", 10.0), (2020, "1", "a", "A", 8.0), (2024, "1", "a", "A", 15.0), (2020, "2", "b", "B", 10.0)]
    rows += [(2024, "2", "b", "B", 8.0), (2020, "3", "a", "A", 0.0), (2024, "3", "a", "A", 5.0), (2020, "3", "b", "B", 5.0)]
    frame = spark.createDataFrame(rows, "year long, AREA string, OCC_CODE string, sector_label string, TOT_EMP double")
    close(keyed(areas.employment_shift_share(frame), 2), {("1", "A"): (10, 5, -1, 3, 3), ("2", "B"): (10, -2, -1, -1, 0)})


def test_panel_keeps_rows_of_either_side_once(spark, pressure_rows):
    day = dt.date(2021, 5, 1)
    sector = [
        (day, "US", "Accounting", 10.0, None, "Business & Finance", None),
        (day, "US", "Marketing", 20.0, None, "Business & Finance", None),
        (dt.date(2021, 6, 1), "US", "Marketing", 60.0, None, "Business & Finance", None),
        (day, "US-12345", "Marketing", None, 3.0, "Business & Finance", None),
        (day, "US-123456", "Marketing", 1.0, None, "Business & Finance", None),
        (dt.date(2025, 1, 1), "US", "Marketing", 1.0, None, "Business & Finance", None),
    ]
    growth = [(2021, "99", "Business & Finance", 5.0, None, 1.0, None), (2021, "99", "Business & Finance", 4.0, 7.0, 2.0, None)]
    growth.append((2020, "99", "Engineering", 1.0, 1.0, 0.0, 0.0))
    columns = "year long, AREA string, sector_label string, A_MEDIAN double, TOT_EMP double, wage_growth_pct double, emp_growth_pct double"
    found = areas.labor_market_panel(
        spark.createDataFrame(sector, SECTOR_POSTINGS),
        spark.createDataFrame(growth, columns),
        spark.createDataFrame(pressure_rows, MONTHLY_PRESSURE),
    )
    total = {y: sum(r[3] for r in pressure_rows if r[0].year == y) for y in (2020, 2021)}
    none = (None,) * 4
    assert keyed(found, 3) == {
        (2021, "99", "Business & Finance"): (30.0, 5.0, 7.0, 2.0, None, total[2021]),
        (2021, "12345", "Business & Finance"): (None, *none, total[2021]),
        (2021, "US-123456", "Business & Finance"): (1.0, *none, total[2021]),
        (2020, "99", "Engineering"): (None, 1.0, 1.0, 0.0, 0.0, total[2020]),
    }
