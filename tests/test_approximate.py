"""The approximate distinct count stays within its stated error of the exact count."""

from __future__ import annotations

import os

import duckdb
import pytest

from labortide import jobs


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_approx_occupation_counts_within_five_percent(spark, data_root, table_set):
    path = os.path.join(data_root, table_set)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {table_set} under TEST_DATA_DIR")
    got = {(r["year"], r["AREA_TYPE"]): r["approx_distinct_occupations"]
           for r in jobs.approx_occupation_counts(spark, path).collect()}
    exact = duckdb.sql(
        f"""
        SELECT CAST(regexp_extract(source_file, '(\\d{{4}})', 1) AS BIGINT) AS year,
               trim(AREA_TYPE) AS area_type,
               count(DISTINCT trim(OCC_CODE)) AS n
        FROM read_parquet('{path}/wage_estimates.parquet')
        GROUP BY ALL
        """
    ).fetchall()
    assert set(got) == {(y, a) for y, a, _ in exact}
    for year, area, n in exact:
        assert abs(got[(year, area)] - n) <= round(0.05 * n), (year, area, got[(year, area)], n)
