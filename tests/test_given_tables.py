"""Outputs follow the given tables, headers are matched loosely, and streams resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labortide import jobs, streaming
from labortide.sources.schemas import RAW_SCHEMAS
from labortide.sources.storage import listed
from labortide.sources.tables import table_path


@pytest.fixture()
def tables(spark, data_root, scratch_dir):
    for name in RAW_SCHEMAS:
        spark.read.parquet(table_path(f"{data_root}/sf0.001", name)).write.parquet(table_path(f"{scratch_dir}/a-b", name))
    return f"{scratch_dir}/a-b"


def replace(df, tables, name):
    """Write a changed table into the test's own folder."""
    rows, schema = df.collect(), df.schema
    df.sparkSession.createDataFrame(rows, schema).write.mode("overwrite").parquet(table_path(tables, name))


def rows_in(report, name):
    return report.where(F.col("table_name") == name).first()["row_count"]


def test_report_follows_a_changed_table_and_earlier_results_stay(spark, tables):
    timeline = jobs.release_timeline(spark, tables)
    before = jobs.quality_report(spark, tables)
    count = timeline.count()
    assert rows_in(before, "release_timeline") == count
    replace(spark.read.parquet(table_path(tables, "model_catalog")).limit(0), tables, "model_catalog")
    after = jobs.quality_report(spark, tables)
    assert rows_in(after, "release_timeline") == 0
    jobs.release_timeline(spark, tables)
    assert timeline.count() == count  # its files are not replaced


def test_a_named_output_folder_is_replaced_as_a_whole(spark, tables, scratch_dir):
    out = f"{scratch_dir}/out"
    assert jobs.release_timeline(spark, tables, out).count() > 0
    jobs.release_date_rejects(spark, tables, out)
    catalog = spark.read.parquet(table_path(tables, "model_catalog")).limit(3)
    replace(catalog.withColumn("publication_date", F.lit("no date")), tables, "model_catalog")
    timeline, rejects = (job(spark, tables, out) for job in (jobs.release_timeline, jobs.release_date_rejects))
    assert timeline.count() == 0 and rejects.count() == 3
    assert sorted(listed(spark, out)) == ["release_date_rejects", "release_timeline"]


def test_unfinished_and_absent_outputs_are_missing(spark, scratch_dir):
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(f"{scratch_dir}/wage_panel")
    report = jobs.report_on(spark, scratch_dir)
    assert report.where("exists").isEmpty() and report.count() >= 6


def test_headers_are_trimmed_and_may_come_in_any_order(spark, tables):
    expected = sorted(map(str, jobs.wage_panel(spark, tables).collect()))
    wages = spark.read.parquet(table_path(tables, "wage_estimates"))
    padded = wages.select(*[F.col(c).alias(f" {c} ") for c in reversed(wages.columns) if c != "PCT_TOTAL"])
    replace(padded, tables, "wage_estimates")
    assert expected and sorted(map(str, jobs.wage_panel(spark, tables).collect())) == expected
    assert jobs.wage_workbook_scan(spark, tables).where("PCT_TOTAL is not null").isEmpty()
    wages = spark.read.parquet(table_path(tables, "wage_estimates"))
    replace(wages.limit(5).drop(" O_GROUP "), tables, "wage_estimates")
    with pytest.raises(ValueError, match="O_GROUP"):
        jobs.wage_panel(spark, tables)


def test_stream_restarts_without_losing_or_repeating_rows(spark, tables, scratch_dir):
    catalog = spark.read.parquet(table_path(tables, "model_catalog")).select(*RAW_SCHEMAS["model_catalog"].names)
    landing, out, state = (f"{scratch_dir}/{x}" for x in ("landing", "out", "state"))
    for part in catalog.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").parquet(landing)
        for _ in range(2):  # the second start meets no new file
            source = streaming.read_stream(spark, landing, RAW_SCHEMAS["model_catalog"])
            streaming.start_release_timeline(source, out, state, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == jobs.release_timeline(spark, tables).count()
