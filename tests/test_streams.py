"""Streams whose output is kept current: restarts, late rows and readers at work.

The arriving rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from labortide import streaming
from labortide.plans import postings, pressure, releases
from labortide.sources.schemas import CATALOG_COLUMNS, MODEL_CATALOG, POSTINGS_BY_SECTOR, SECTOR_TITLES
from tests.compare import assert_same_rows


def arrive(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    newest = max((f for f in os.scandir(folder) if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime_ns)
    os.utime(newest.path, (number, number))


def test_sector_cells_survive_restarts_and_folding(spark, scratch_dir):
    source, out, progress = (f"{scratch_dir}/{x}" for x in ("in", "out", "progress"))
    titles = spark.createDataFrame([(1, "Accounting", "clerk")], SECTOR_TITLES)
    deliveries = [
        [(1, "2021-01-01", "US", "Accounting", "new postings", None), (2, "2021-01-02", "US", "Marketing", "new postings", 2.0)],
        [(3, "2021-01-01", "US", "Accounting", "new postings", 5.0), (4, "junk", "US", "Marketing", "new postings", 2.0)],
        [(5, "2021-01-01", "US", "Accounting", "new postings", 6.0), (6, "2021-01-02", "US", "Marketing", "total postings", 7.0)],
        [(7, "2021-01-03", "US", "Marketing", "total postings", None)],
        [(8, "2021-01-02", "US", "Marketing", "new postings", 9.0), (9, "2020-05-02", "US-12345", "Marketing", "new postings", 1.0)],
    ]

    def run():
        stream = streaming.read_stream(spark, source, POSTINGS_BY_SECTOR, files_per_batch=1)
        streaming.start_sector_postings(stream, titles, out, progress, available_now=True, fold_every=2).awaitTermination()

    def expected(upto):
        rows = spark.createDataFrame([r for d in deliveries[:upto] for r in d], POSTINGS_BY_SECTOR)
        return postings.sector_postings(rows, titles).collect()

    for number, rows in enumerate(deliveries[:3], 1):
        arrive(spark, source, number, rows, POSTINGS_BY_SECTOR)
    run()
    reader = streaming.read_current_cells(spark, out)
    assert_same_rows(reader.collect(), expected(3))
    for number, rows in enumerate(deliveries[3:], 4):
        arrive(spark, source, number, rows, POSTINGS_BY_SECTOR)
    run()
    assert_same_rows(reader.collect(), expected(3))
    assert_same_rows(streaming.read_current_cells(spark, out).collect(), expected(5))
    run()
    assert_same_rows(streaming.read_current_cells(spark, out).collect(), expected(5))


def test_folding_removes_only_what_no_reader_needs(spark, scratch_dir):
    table = streaming.versions.KeyedTable(scratch_dir, SECTOR_TITLES, ("row_no",))
    for number in range(7):
        table.upsert(spark.createDataFrame([(number % 3, f"from {number}", "x")], SECTOR_TITLES), number, 2)
    assert table.full.finished(spark) == [3, 5]
    assert table.changes.finished(spark) == [4, 5, 6]
    assert {r.sector for r in table.current(spark).collect()} == {"from 4", "from 5", "from 6"}


def test_pressure_takes_late_releases(spark, scratch_dir):
    source, out, progress = (f"{scratch_dir}/{x}" for x in ("in", "out", "progress"))
    days = [[dt.date(2022, 3, 4), dt.date(2022, 5, 1)], [dt.date(2020, 2, 9)]]
    rows = [[tuple({"model": "GPT-4", "publication_date": str(d)}.get(c) for c in CATALOG_COLUMNS) for d in part] for part in days]
    for number in (1, 2):
        arrive(spark, source, number, rows[number - 1], MODEL_CATALOG)
        stream = streaming.read_stream(spark, source, MODEL_CATALOG)
        streaming.start_monthly_pressure(stream, out, progress, available_now=True).awaitTermination()
        catalog = spark.createDataFrame([r for part in rows[:number] for r in part], MODEL_CATALOG)
        expected = pressure.monthly_pressure(releases.release_rows(catalog))
        assert_same_rows(streaming.read_monthly_pressure(spark, out).collect(), expected.collect())


def test_small_files_share_a_batch(spark, scratch_dir):
    source, sizes = f"{scratch_dir}/in", []
    for number in range(1, 6):
        arrive(spark, source, number, [(number, "2022-03-04", "US", "a", "new postings", 1.0)], POSTINGS_BY_SECTOR)
    stream = streaming.read_stream(spark, source, POSTINGS_BY_SECTOR, bytes_per_batch=1024**2)
    writer = stream.writeStream.option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True)
    writer.foreachBatch(lambda batch, _: sizes.append(batch.count())).start().awaitTermination()
    assert sizes == [5]
