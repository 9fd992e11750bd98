"""Courses of postings, job titles, yearly rates and changed rows against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from labortide.plans import changes, courses, job_titles, wages
from labortide.sources.schemas import MONTHLY_PRESSURE, SECTOR_POSTINGS, WAGE_COLUMNS


def months(first, count):
    return [dt.date((first + i) // 12, (first + i) % 12 + 1, 1) for i in range(count)]


def sector(spark, series):
    """Postings rows of {name: [(date, value)]}."""
    rows = [(day, "US", name, value, None, None, None) for name, held in series.items() for day, value in held]
    return spark.createDataFrame(rows, SECTOR_POSTINGS)


def spread(values):
    return sum((x - fmean(values)) ** 2 for x in values)


def test_level_shift_is_the_best_of_all_splits(spark):
    rng = random.Random(5)
    calendar = months(2022 * 12, 30)
    series = {f"s{i}": [(m.replace(day=d), rng.gauss(50 + 20 * (k > i), 5)) for k, m in enumerate(calendar) for d in (1, 9) if rng.random() < 0.7] for i in range(12)}
    series |= {
        "tie": list(zip(calendar, [1.0, 2.0, 3.0])),
        "flat": [(m.replace(day=d), 0.1) for m in calendar for d in (1, 2, 3)],
        "one": [(calendar[0], 4.0)],
        "null": [(calendar[0], None)],
    }
    expected = {}
    for name, held in series.items():
        by_month = defaultdict(list)
        for day, value in held:
            if value is not None:
                by_month[day.replace(day=1)].append(value)
        order = sorted(by_month)
        values = [fmean(by_month[m]) for m in order]
        if not order:
            continue
        expected[name] = (len(order), None, None, None, None)
        if name not in ("flat", "one"):
            left, at = min((round(spread(values[:i]) + spread(values[i:]), 9), i) for i in range(1, len(values)))
            expected[name] = (len(order), order[at], fmean(values[:at]), fmean(values[at:]), 1 - left / spread(values))
    found = {r.display_name: tuple(r)[2:] for r in courses.postings_level_shift(sector(spark, series)).collect()}
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        assert found[name][:2] == row[:2], name
        assert found[name][2:] == (row[2:] if row[1] is None else pytest.approx(row[2:])), name


def test_forecast_continues_lines_and_years_and_else_the_last_value(spark):
    calendar = months(2022 * 12 + 4, 48)  # three years before the first start and one after it
    rng = random.Random(6)
    year = [rng.uniform(50, 150) for _ in range(12)]
    series = {
        "line": [(m, 200 - 1.5 * i) for i, m in enumerate(calendar)],
        "year": [(m, year[i % 12]) for i, m in enumerate(calendar)],
        "gap": [(m, 10.0 + i) for i, m in enumerate(calendar) if i not in (20, 40)],
        "late": [(m, 7.0) for m in calendar[36:]],
        "ended": [(calendar[0], 3.0)],
    }
    rows = courses.postings_forecast(sector(spark, series)).collect()
    assert Counter(r.display_name for r in rows) == {"line": 24, "year": 24, "gap": 24, "ended": 24}
    place = {m: i for i, m in enumerate(months(2022 * 12 + 4, 60))}
    for r in rows:
        i, start = place[r.month], 36 if place[r.month] < 48 else 48
        last = {"line": 200 - 1.5 * (start - 1), "year": year[11], "gap": 9.0 + start, "ended": 3.0}[r.display_name]
        course = {"line": 200 - 1.5 * i, "year": year[i % 12]}.get(r.display_name, last)
        assert (r.forecast, r.last_value) == (pytest.approx(course), pytest.approx(last)), r
        assert r.actual == (dict(series[r.display_name]).get(r.month) and pytest.approx(dict(series[r.display_name])[r.month]))


def test_knowledge_work_leaves_unclear_names_out(spark):
    day = dt.date(2024, 3, 5)
    values = {"Accounting": [(day, 10.0), (day.replace(day=6), 20.0)], " accounting": [(day, 900.0)], "Driving": [(day, 5.0)], "Nursing": [(day, None), (dt.date(2030, 1, 1), 4.0)]}
    pressure = spark.createDataFrame([(dt.date(2024, 3, 1), 1, 0, 1, 2.5)], MONTHLY_PRESSURE)
    found = {tuple(r) for r in courses.knowledge_work_gap(sector(spark, values), pressure).collect()}
    assert found == {(dt.date(2024, 3, 1), "US", 15.0, 5.0, 10.0, 2.5), (dt.date(2030, 1, 1), "US", None, 4.0, None, None)}


def test_job_titles_take_the_most_similar_occupation(spark):
    def wage(code, title, median, group="detailed", area="1"):
        held = {"source_file": "all_data_M_2024.xlsx", "AREA_TYPE": area, "NAICS_TITLE": "Cross-industry", "O_GROUP": group, "OCC_CODE": code, "OCC_TITLE": title, "A_MEDIAN": median}
        return tuple(held.get(c) for c in WAGE_COLUMNS)

    rng = random.Random(7)
    pool = ["Data", "Software", "Nurse", "Engineers", "Managers", "s", "Sales", "Web"]
    jobs = [(f"{i:02d}", " ".join(rng.sample(pool, rng.randint(1, 4))), str(rng.randint(1, 9))) for i in range(25)]
    rows = [wage(*j) for j in jobs + jobs[:5]] + [wage("00", jobs[0][1], "*"), wage("99", "Chef", "1", "major"), wage("98", "Chef", "1", area="2"), wage("97", None, "1")]
    names = ["data engineer", "MANAGER, web", " S ,s,nurses/sales", "chef", "software-data web managers"]
    titles = spark.createDataFrame([("A", "old", 1), ("A", ", ".join(names), 2), ("B", None, 3)], "sector string, job_titles string, row_no long")

    def words(name):
        return {re.sub("(?<=.)s$", "", w) for w in re.findall("[a-z0-9]+", name.lower())}

    expected = {}
    for name in {n.strip() for n in ",".join(names).split(",")}:
        best = min((-len(words(name) & words(t)) / len(words(name) | words(t)), c, t, float(m)) for c, t, m in jobs)
        expected[name] = (*best[1:], -best[0]) if best[0] else (None, None, None, 0.0)
    found = job_titles.job_title_wages(titles, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in WAGE_COLUMNS)))
    assert {r.job_title: tuple(r)[2:] for r in found.collect()} == expected


def test_yearly_rate_is_null_where_growth_has_no_rate(spark):
    rows = [(2022, 121.0, 100.0), (2021, 0.0, 5.0), (2020, 5.0, 5.0), (2022, 4.0, 0.0), (2022, -4.0, 4.0), (2022, None, 4.0)]
    df = spark.createDataFrame(rows, "year long, v double, base_v double")
    found = [r[0] for r in df.select(wages.yearly_rate("v", F.col("year") - 2020)).collect()]
    assert found == [pytest.approx(10.0), -100.0, None, None, None, None]


def test_changes_count_repeated_rows(spark):
    rng = random.Random(8)
    before, after = ([(rng.choice([None, "a", "b"]), rng.choice([None, 1.5, 2.5])) for _ in range(n)] for n in (30, 45))
    schema = "copies string, old double"
    found = changes.row_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    kept = (Counter(before) & Counter(after)).total()
    assert tuple(changes.change_counts(found, "t").first()) == ("t", 30, 45, kept, 45 - kept, 30 - kept)
    differ = Counter(after)
    differ.subtract(before)
    assert {tuple(r)[:2]: r.added for r in changes.added_and_removed(found).collect()} == {k: n for k, n in differ.items() if n}
    empty = spark.createDataFrame([], schema)
    assert tuple(changes.change_counts(changes.row_changes(empty, empty), "t").first()) == ("t", 0, 0, 0, 0, 0)
