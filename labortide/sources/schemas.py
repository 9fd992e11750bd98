"""Declared schemas of the raw tables and of the six outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


WAGE_COLUMNS = (
    "source_file", "AREA", "AREA_TITLE", "AREA_TYPE", "PRIM_STATE", "NAICS", "NAICS_TITLE",
    "I_GROUP", "OWN_CODE", "OCC_CODE", "OCC_TITLE", "O_GROUP", "TOT_EMP", "EMP_PRSE",
    "JOBS_1000", "LOC_QUOTIENT", "PCT_TOTAL", "H_MEAN", "A_MEAN", "MEAN_PRSE", "H_PCT10",
    "H_PCT25", "H_MEDIAN", "H_PCT75", "H_PCT90", "A_PCT10", "A_PCT25", "A_MEDIAN",
    "A_PCT75", "A_PCT90", "ANNUAL", "HOURLY",
)
WAGE_ESTIMATES = StructType(_text(*WAGE_COLUMNS))

CATALOG_COLUMNS = (
    "model", "organization", "domain", "task", "publication_date", "model_accessibility",
    "organization_categorization", "open_model_weights", "parameters",
    "training_compute_flop", "notability_criteria",
)
MODEL_CATALOG = StructType(_text(*CATALOG_COLUMNS))

POSTINGS_BY_SECTOR = StructType(
    [StructField("row_no", LongType())]
    + _text("date", "market", "display_name", "variable")
    + [StructField("postings_index", DoubleType())]
)

POSTINGS_AGGREGATE = StructType(
    _text("date", "market", "variable")
    + [StructField("postings_index_sa", DoubleType()), StructField("postings_index_nsa", DoubleType())]
)

SECTOR_TITLES = StructType(
    [StructField("row_no", LongType())] + _text("sector", "job_titles")
)

RAW_SCHEMAS = {
    "wage_estimates": WAGE_ESTIMATES,
    "model_catalog": MODEL_CATALOG,
    "postings_by_sector": POSTINGS_BY_SECTOR,
    "postings_aggregate": POSTINGS_AGGREGATE,
    "sector_titles": SECTOR_TITLES,
}

RELEASE_TIMELINE = StructType(
    _text("model", "organization", "domain", "task")
    + [StructField("publication_date", DateType())]
    + _text("model_accessibility", "organization_categorization", "open_model_weights")
    + [StructField("is_milestone", BooleanType()), StructField("domain_simplified", StringType())]
)

MEASURE_FIELDS = [
    StructField(m, DoubleType())
    for m in ("TOT_EMP", "A_MEDIAN", "A_MEAN", "A_PCT10", "A_PCT25", "A_PCT75", "A_PCT90", "H_MEDIAN")
]

WAGE_PANEL = StructType(
    [StructField("year", LongType())]
    + _text("OCC_CODE", "OCC_TITLE")
    + MEASURE_FIELDS
    + [StructField("sector_label", StringType())]
)

SECTOR_POSTINGS = StructType(
    [StructField("date", DateType())]
    + _text("market", "display_name")
    + [StructField("new_postings_index", DoubleType()), StructField("total_postings_index", DoubleType())]
    + _text("sector_group", "job_titles")
)

NATIONAL_POSTINGS = StructType(
    [
        StructField("date", DateType()),
        StructField("market", StringType()),
        StructField("new_postings_SA", DoubleType()),
        StructField("new_postings_NSA", DoubleType()),
    ]
)

MONTHLY_PRESSURE = StructType(
    [
        StructField("month", DateType()),
        StructField("total_releases", LongType()),
        StructField("milestone_releases", LongType()),
        StructField("weighted_pressure", LongType()),
        StructField("rolling_3m_pressure", DoubleType()),
    ]
)

WAGE_GROWTH = StructType(
    [StructField("year", LongType())]
    + _text("OCC_CODE", "OCC_TITLE", "sector_label")
    + [
        StructField(n, DoubleType())
        for n in ("A_MEDIAN", "TOT_EMP", "wage_growth_pct", "emp_growth_pct", "A_PCT10", "A_PCT90")
    ]
)

OUTPUT_SCHEMAS = {
    "release_timeline": RELEASE_TIMELINE,
    "wage_panel": WAGE_PANEL,
    "sector_postings": SECTOR_POSTINGS,
    "national_postings": NATIONAL_POSTINGS,
    "monthly_pressure": MONTHLY_PRESSURE,
    "wage_growth": WAGE_GROWTH,
}
