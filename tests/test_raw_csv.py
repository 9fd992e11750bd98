"""Raw CSV files as a start, with rows written by hand or taken from the given tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from labortide import config, jobs
from labortide.plans import postings
from labortide.sources.csv import read_csv, write_csv
from labortide.sources.raw_csv import read_delivery
from labortide.sources.schemas import OUTPUT_SCHEMAS
from labortide.sources.tables import read_table
from tests.compare import assert_same_rows


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


POSTINGS = "date,market,display_name,variable,postings_index\n"


def test_first_and_last_values_follow_the_files(spark, scratch_dir):
    put(scratch_dir, "postings_by_sector.csv/part-2.csv", POSTINGS + "2021-01-01,US,Accounting,new postings,3\n")
    put(
        scratch_dir,
        "postings_by_sector.csv/part-1.csv",
        POSTINGS
        + "2021-01-01,US,Accounting,new postings,\n2021-01-01,US,Accounting,new postings,7.5\n"
        + "2021-01-01,US,Accounting,new postings,8\n2021-01-02,US,Marketing,total postings,n/a\n"
        + '2021-01-03,US,"IT Infrastructure, Operations & Support",total postings,1e1\n',
    )
    titles = 'sector,job_titles\nAccounting,clerk\nAccounting,"a ""b"", c "\nMarketing,\nIT Operations & Helpdesk,""\n'
    put(scratch_dir, "sector_titles.csv", titles)
    assert_same_rows(
        jobs.sector_postings_from_files(spark, scratch_dir).collect(),
        [
            (dt.date(2021, 1, 1), "US", "Accounting", 7.5, None, "Business & Finance", 'a "b", c '),
            (dt.date(2021, 1, 3), "US", "IT Infrastructure, Operations & Support", None, 10.0, "Tech & Computing", ""),
        ],
    )


@pytest.mark.parametrize(("files", "split"), [(1, "2k"), (7, "128m"), (3, "10k")])
def test_files_and_splits_change_nothing(spark, data_root, scratch_dir, files, split):
    tables = f"{data_root}/odd"
    for name in ("postings_by_sector", "sector_titles"):
        rows = read_table(spark, tables, name).repartitionByRange(files, "row_no").sortWithinPartitions("row_no")
        write_csv(rows.drop("row_no"), f"{scratch_dir}/{name}.csv")
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        if split == "2k":
            assert read_delivery(spark, scratch_dir, "postings_by_sector").rdd.getNumPartitions() > 20
        found = jobs.sector_postings_from_files(spark, scratch_dir).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wide = postings.sector_postings(*(read_table(spark, tables, t) for t in ("postings_by_sector", "sector_titles")))
    assert_same_rows(found, wide.collect())


def test_files_with_another_header_are_an_error(spark, scratch_dir):
    put(scratch_dir, "postings_by_sector.csv/1.csv", POSTINGS + "2021-01-01,US,Accounting,new postings,3\n")
    put(scratch_dir, "postings_by_sector.csv/2.csv", "market,date,display_name,variable,postings_index\nUS,2021-01-01,a,b,1\n")
    with pytest.raises(Exception, match="header"):
        read_delivery(spark, scratch_dir, "postings_by_sector").collect()
    put(scratch_dir, "sector_titles.csv", "sector\nAccounting\n")
    with pytest.raises(ValueError, match="job_titles"):
        read_delivery(spark, scratch_dir, "sector_titles")


def test_outputs_without_workbooks(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    for name in config.RAW_TABLES[1:]:
        rows = read_table(spark, tables, name)
        if "row_no" in rows.columns:
            rows = rows.coalesce(1).sortWithinPartitions("row_no").drop("row_no")
        write_csv(rows, f"{scratch_dir}/raw/{name}.csv")
    report = {r.table_name: r for r in jobs.refresh_from_files(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out").collect()}
    whole = {r.table_name: r for r in jobs.refresh(spark, tables, f"{scratch_dir}/whole").collect()}
    assert not any(r.all_present for r in report.values()) and all(r.all_present for r in whole.values())
    for name in config.OUTPUT_TABLES:
        if name.startswith("wage"):
            assert tuple(report[name]) == (name, False, None, None, None, None, False)
            continue
        assert tuple(report[name])[:-1] == tuple(whole[name])[:-1]
        written = [jobs.read_csv(spark, f"{scratch_dir}/{d}/{name}", jobs.OUTPUT_SCHEMAS[name]).collect() for d in ("out", "whole")]
        assert_same_rows(*written)


def test_a_folder_without_any_file_makes_no_output(spark, scratch_dir):
    report = jobs.refresh_from_files(spark, f"{scratch_dir}/none", f"{scratch_dir}/out").collect()
    assert len(report) == 6 and not any(r.exists for r in report)


def test_a_malformed_date_in_an_output_is_an_error(spark, scratch_dir):
    """The second file's date is corrupted on purpose."""
    schema = OUTPUT_SCHEMAS["monthly_pressure"]
    for name, day in (("good", "2024-03-01"), ("bad", "2024-13-01")):
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(",".join(schema.names) + f"\n{day},1,0,1,1.0\n")
    assert read_csv(spark, f"{scratch_dir}/good.csv", schema).first().month == dt.date(2024, 3, 1)
    with pytest.raises(Exception, match="2024-13-01|MALFORMED"):
        read_csv(spark, f"{scratch_dir}/bad.csv", schema).collect()
