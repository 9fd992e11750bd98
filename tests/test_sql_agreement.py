"""Every job with a SQL statement returns exactly what the statement returns.

The statements (``labortide/plans/sql``) spell each job's rules out in DuckDB
SQL over the raw tables; the Spark plan must give the same columns and the
same rows as a multiset, on the smallest generated table set and on the
small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from labortide import config, jobs
from labortide.plans import sql
from tests.compare import assert_same_rows

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param} under TEST_DATA_DIR")
    con = duckdb.connect()
    for t in config.RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_statement(spark, tables, name):
    path, con = tables
    result = getattr(jobs, name)(spark, path)
    expected = con.sql(sql.statement(name))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
