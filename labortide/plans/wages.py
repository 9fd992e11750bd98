"""Wage workbooks: yearly scans, typed measures, the national panel, growth
against a base year, leaders, ranges and per-year coverage counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import (
    clean_numeric,
    compound_rate,
    format_percent,
    map_labels,
    numeric_category,
    round_half_even,
    trim_text,
)
from labortide.operators.ranking import argmax_per_group
from labortide.operators.series import baseline_join, fill_periods, growth_columns
from labortide.operators.tables import trim_headers, trimmed_equals, with_columns_as
from labortide.sources.schemas import WAGE_COLUMNS

PANEL_COLUMNS = (
    "year", "OCC_CODE", "OCC_TITLE", *config.WAGE_MEASURES, "sector_label",
)
GROWTH_COLUMNS = (
    "year", "OCC_CODE", "OCC_TITLE", "sector_label", "A_MEDIAN", "TOT_EMP",
    "wage_growth_pct", "emp_growth_pct", "A_PCT10", "A_PCT90",
)
GROWTH_PAIRS = (("A_MEDIAN", "wage_growth_pct"), ("TOT_EMP", "emp_growth_pct"))
GROWTH_METRICS = ("wage_growth_pct", "emp_growth_pct")


def workbook_year(source_file: Column | str = "source_file") -> Column:
    """The four-digit year in a workbook name such as ``all_data_M_2021.xlsx``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(c, config.WAGE_FILE_YEAR_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.cast("long"))


def workbook_scan(
    wages: DataFrame, years: Sequence[int] | None = config.WAGE_YEARS
) -> DataFrame:
    """All-text workbook rows of the chosen years, tagged with their year.

    Header names are matched after trimming and a column a workbook lacks is
    null. The year filter is written on the file name itself, an ``IN`` list
    that reaches the Parquet scan, so files (or row groups) of other years are
    skipped rather than read and dropped. ``years=None`` keeps every year.
    """
    df = trim_headers(wages)
    if years is not None:
        names = [config.WAGE_FILE_TEMPLATE.format(year=y) for y in years]
        df = df.where(F.col("source_file").isin(names))
    df = with_columns_as(df, WAGE_COLUMNS)
    return df.select(workbook_year().alias("year"), *WAGE_COLUMNS)


def wage_estimates_clean(wages: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """Typed wage rows of every area, industry and occupation of the years."""
    scanned = workbook_scan(wages, years)
    trimmed = ("AREA", "AREA_TYPE", "NAICS", "OWN_CODE", "OCC_CODE", "O_GROUP")
    return scanned.select(
        "year",
        *[trim_text(F.col(c)).alias(c) for c in trimmed],
        "OCC_TITLE",
        *[clean_numeric(F.col(m)).alias(m) for m in config.WAGE_MEASURES],
    )


def group_scope(
    national: bool = True, cross_industry: bool = True, major_only: bool = True
) -> Column:
    """Trimmed, case-sensitive scope test for the occupation-group tables."""
    conditions = {}
    if national:
        conditions["AREA_TYPE"] = config.NATIONAL_AREA_TYPE
    if cross_industry:
        conditions["NAICS_TITLE"] = config.CROSS_INDUSTRY_TITLE
    if major_only:
        conditions["O_GROUP"] = config.MAJOR_GROUP
    return trimmed_equals(conditions)


def in_groups(codes: Sequence[str] | None = None) -> Column:
    codes = codes or [code for code, _ in config.OCCUPATION_GROUPS]
    return trim_text(F.col("OCC_CODE")).isin(list(codes))


def sector_label(code: Column | str = "OCC_CODE") -> Column:
    return map_labels(code, config.OCCUPATION_GROUPS)


PANEL_COLUMNS = (
    "source_file", "AREA_TYPE", "NAICS_TITLE", "O_GROUP", "OCC_CODE", "OCC_TITLE", *config.WAGE_MEASURES
)  # of the workbooks, read for the panel


def wage_panel(wages: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """National cross-industry panel of the six major occupation groups.

    One scan with one combined filter: the year list reaches the Parquet
    reader, the trimmed scope tests run in the same code-generated stage, and
    only the surviving rows are cleaned.
    """
    scoped = workbook_scan(wages, years).where(group_scope() & in_groups())
    code = trim_text(F.col("OCC_CODE"))
    return scoped.select(
        "year",
        code.alias("OCC_CODE"),
        "OCC_TITLE",
        *[clean_numeric(F.col(m)).alias(m) for m in config.WAGE_MEASURES],
        sector_label(code).alias("sector_label"),
    )


def wage_growth_from(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    base_year: int = config.BASE_YEAR,
    base_rows: DataFrame | None = None,
) -> DataFrame:
    """Growth of A_MEDIAN and TOT_EMP of every row against its keys' base year.

    Every row meets every base-year row of its keys (a repeated base row
    multiplies rows; none gives null growth). The join is on the group keys
    only, so it is an equi-join that adaptive execution turns into a
    broadcast when the measured base side is small and a shuffle join
    otherwise. ``base_rows``, when given, are the same rows built from a scan
    of the base year's workbook only, so the base side reads one file's
    row groups instead of every year's.
    """
    joined = baseline_join(rows, keys, "year", base_year, ["A_MEDIAN", "TOT_EMP"], base_rows=base_rows)
    return growth_columns(joined, GROWTH_PAIRS).select(*columns)


def wage_growth(
    panel: DataFrame, base_year: int = config.BASE_YEAR, base_panel: DataFrame | None = None
) -> DataFrame:
    """Median wage and employment growth of each panel row since the base year."""
    return wage_growth_from(panel, ["OCC_CODE"], GROWTH_COLUMNS, base_year, base_panel)


def area_group_rows(wages: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """Cross-industry rows of the six major groups in every area."""
    scoped = workbook_scan(wages, years).where(group_scope(national=False) & in_groups())
    code = trim_text(F.col("OCC_CODE"))
    return scoped.select(
        "year",
        trim_text(F.col("AREA")).alias("AREA"),
        trim_text(F.col("AREA_TYPE")).alias("AREA_TYPE"),
        code.alias("OCC_CODE"),
        sector_label(code).alias("sector_label"),
        *[clean_numeric(F.col(m)).alias(m) for m in ("A_MEDIAN", "TOT_EMP", "A_PCT10", "A_PCT90")],
    )


def wage_growth_by_area(wages: DataFrame, base_year: int = config.BASE_YEAR) -> DataFrame:
    cols = (
        "year", "AREA", "AREA_TYPE", "OCC_CODE", "sector_label", "A_MEDIAN", "TOT_EMP",
        "wage_growth_pct", "emp_growth_pct",
    )
    return wage_growth_from(
        area_group_rows(wages), ["AREA", "OCC_CODE"], cols, base_year, area_group_rows(wages, [base_year])
    )


def yearly_rate(value: str, years: Column) -> Column:
    """Compound yearly growth in percent since the base year, from the values; null where it has none."""
    ratio = F.try_divide(F.col(value), F.col(f"base_{value}"))
    return F.when((years > 0) & (ratio >= 0), (F.pow(ratio, 1 / years) - 1) * 100)


def wage_growth_by_area_annualized(wages: DataFrame, base_year: int = config.BASE_YEAR) -> DataFrame:
    """Growth of the six groups in every area since the base year, beside the compound yearly rates.

    Every row meets every base-year row of its area and occupation, as in
    ``wage_growth_by_area``.
    """
    joined = baseline_join(
        area_group_rows(wages), ["AREA", "OCC_CODE"], "year", base_year, ["A_MEDIAN", "TOT_EMP"],
        base_rows=area_group_rows(wages, [base_year]),
    )
    years = F.col("year") - F.lit(base_year)
    return growth_columns(joined, GROWTH_PAIRS).select(
        "year", "AREA", "AREA_TYPE", "OCC_CODE", "sector_label", "A_MEDIAN", "TOT_EMP", *GROWTH_METRICS,
        yearly_rate("A_MEDIAN", years).alias("wage_annual_pct"),
        yearly_rate("TOT_EMP", years).alias("emp_annual_pct"),
    )


def industry_group_rows(wages: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """National rows of the six major groups within every industry."""
    scoped = workbook_scan(wages, years).where(group_scope(cross_industry=False) & in_groups())
    code = trim_text(F.col("OCC_CODE"))
    return scoped.select(
        "year",
        trim_text(F.col("NAICS")).alias("NAICS"),
        trim_text(F.col("NAICS_TITLE")).alias("NAICS_TITLE"),
        code.alias("OCC_CODE"),
        sector_label(code).alias("sector_label"),
        clean_numeric(F.col("A_MEDIAN")).alias("A_MEDIAN"),
        clean_numeric(F.col("TOT_EMP")).alias("TOT_EMP"),
    )


def wage_growth_by_industry(wages: DataFrame, base_year: int = config.BASE_YEAR) -> DataFrame:
    """National growth of the six groups within every industry."""
    cols = (
        "year", "NAICS", "NAICS_TITLE", "OCC_CODE", "sector_label", "A_MEDIAN", "TOT_EMP",
        "wage_growth_pct", "emp_growth_pct",
    )
    return wage_growth_from(
        industry_group_rows(wages), ["NAICS", "OCC_CODE"], cols, base_year,
        industry_group_rows(wages, [base_year]),
    )


def detailed_occupation_rows(wages: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """National cross-industry rows of every occupation code and level."""
    scoped = workbook_scan(wages, years).where(group_scope(major_only=False))
    return scoped.select(
        "year",
        trim_text(F.col("OCC_CODE")).alias("OCC_CODE"),
        "OCC_TITLE",
        trim_text(F.col("O_GROUP")).alias("O_GROUP"),
        clean_numeric(F.col("A_MEDIAN")).alias("A_MEDIAN"),
        clean_numeric(F.col("TOT_EMP")).alias("TOT_EMP"),
    )


def wage_growth_detailed_occupations(wages: DataFrame, base_year: int = config.BASE_YEAR) -> DataFrame:
    """National cross-industry growth of every occupation code and level."""
    cols = (
        "year", "OCC_CODE", "OCC_TITLE", "O_GROUP", "A_MEDIAN", "TOT_EMP",
        "wage_growth_pct", "emp_growth_pct",
    )
    return wage_growth_from(
        detailed_occupation_rows(wages), ["OCC_CODE"], cols, base_year,
        detailed_occupation_rows(wages, [base_year]),
    )


def growth_leaders_by(growth: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of ``by`` and metric: the row with the largest growth.

    Ties go to the smaller occupation code; a metric without a value gives no
    row. Labels are signed one-decimal percents.
    """
    best = argmax_per_group(
        growth, list(by), GROWTH_METRICS, ["OCC_CODE"], ["OCC_CODE", "sector_label"],
        value_col="growth_pct",
    )
    return best.select(
        *by, "metric", "OCC_CODE", "sector_label", "growth_pct",
        format_percent(F.col("growth_pct"), 1).alias("label"),
    )


def growth_leaders(growth: DataFrame, year: int = config.LEADER_YEAR) -> DataFrame:
    """The leading group in wage growth and in employment growth in ``year``."""
    return growth_leaders_by(growth.where(F.col("year") == F.lit(year)), [])


def growth_leaders_by_year(growth: DataFrame) -> DataFrame:
    return growth_leaders_by(growth, ["year"])


def growth_leaders_by_area(growth_by_area: DataFrame, year: int = config.LEADER_YEAR) -> DataFrame:
    return growth_leaders_by(growth_by_area.where(F.col("year") == F.lit(year)), ["AREA"])


def wage_range(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """10th percentile, median, 90th percentile and their spread per row."""
    return panel.select(
        "year", *by, "OCC_CODE", "sector_label", "A_PCT10", "A_MEDIAN", "A_PCT90",
        (F.col("A_PCT90") - F.col("A_PCT10")).alias("spread"),
    )


def wage_range_by_area(wages: DataFrame) -> DataFrame:
    return wage_range(area_group_rows(wages), ["AREA"])


def employment_trend(growth: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Employment and its growth since the base year, by group then year."""
    return growth.select("year", *by, "OCC_CODE", "sector_label", "TOT_EMP", "emp_growth_pct").orderBy(
        *by, "sector_label", "year"
    )


def employment_trend_by_area(growth_by_area: DataFrame) -> DataFrame:
    return employment_trend(growth_by_area, ["AREA"])


def years_frame(df: DataFrame, years: Sequence[int], col: str = "year") -> DataFrame:
    """A small frame holding one row per year."""
    return df.sparkSession.createDataFrame([(int(y),) for y in years], f"{col} long")


def wage_panel_summary(panel: DataFrame, years: Sequence[int] = config.WAGE_YEARS) -> DataFrame:
    """Rows and distinct codes per year, years without rows included.

    The codes of a year are deduplicated per (year, code) in a first
    aggregate, so the list built afterwards holds each code once and its
    length is bounded by the number of occupation codes, not by rows.
    """
    per_code = panel.groupBy("year", "OCC_CODE").agg(F.count(F.lit(1)).alias("n"))
    per_year = per_code.groupBy("year").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count("OCC_CODE").alias("distinct_codes"),
        F.array_join(F.array_sort(F.collect_list("OCC_CODE")), ", ").alias("codes"),
    )
    return (
        years_frame(panel, years)
        .join(per_year, "year", "left")
        .select(
            "year",
            F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count"),
            F.coalesce(F.col("distinct_codes"), F.lit(0).cast("long")).alias("distinct_codes"),
            F.coalesce(F.col("codes"), F.lit("")).alias("codes"),
        )
        .orderBy("year")
    )


def wage_panel_key_repeats(panel: DataFrame) -> DataFrame:
    """(year, code) pairs with more than one panel row; they multiply growth rows."""
    return (
        panel.groupBy("year", "OCC_CODE")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def occupation_counts(wages: DataFrame, years: Sequence[int] = (2019, *config.WAGE_YEARS)) -> DataFrame:
    """Rows and exact distinct occupation codes per year and area type.

    Every (year, area type) pair is listed, with zeros where the pair has no
    rows. Distinct codes are counted by first reducing to (year, area type,
    code), which every task pre-aggregates, so a dominant area type does not
    land whole on one task.
    """
    rows = wages.select(
        workbook_year().alias("year"),
        trim_text(F.col("AREA_TYPE")).alias("AREA_TYPE"),
        trim_text(F.col("OCC_CODE")).alias("OCC_CODE"),
    )
    per_code = rows.groupBy("year", "AREA_TYPE", "OCC_CODE").agg(F.count(F.lit(1)).alias("n"))
    counts = per_code.groupBy("year", "AREA_TYPE").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count("OCC_CODE").alias("distinct_occupations"),
    )
    listed = F.array(*[F.lit(int(y)).cast("long") for y in years])
    filled = fill_periods(counts, ["AREA_TYPE"], "year", listed, ["row_count", "distinct_occupations"])
    return filled.select("year", "AREA_TYPE", "row_count", "distinct_occupations")


def approx_occupation_counts(wages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct codes per (year, area type) present.

    Each task keeps one fixed-size sketch per group and only the sketches are
    shuffled, so the cost does not depend on how many rows a group holds.
    """
    return wages.groupBy(
        workbook_year().alias("year"), trim_text(F.col("AREA_TYPE")).alias("AREA_TYPE")
    ).agg(
        F.approx_count_distinct(trim_text(F.col("OCC_CODE")), rsd).cast("long").alias(
            "approx_distinct_occupations"
        )
    )


SENTINEL_NAMES = (("#", "n_hash"), ("*", "n_star"), ("**", "n_double_star"))


def wage_sentinel_counts(
    wages: DataFrame, measures: Sequence[str] = config.WAGE_MEASURES
) -> DataFrame:
    """Per year and measure: cells that are numbers, each sentinel, junk or null.

    Each cell is classified once, in a projection; the aggregate then only
    compares the short labels. All counts come from one aggregate per year
    with a partial step in every task, and the small per-year result is
    turned into one row per measure.
    """
    labels = [("number", "n_number"), *SENTINEL_NAMES, ("junk", "n_junk"), ("null", "n_null")]
    classified = wages.select(
        workbook_year().alias("year"),
        *[numeric_category(F.col(m), [s for s, _ in SENTINEL_NAMES]).alias(m) for m in measures],
    )
    aggs = [F.count(F.lit(1)).alias("n_cells")]
    for m in measures:
        for value, name in labels:
            aggs.append(F.count_if(F.col(m) == F.lit(value)).alias(f"{m}__{name}"))
    per_year = classified.groupBy("year").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    *[F.col(f"{m}__{name}").alias(name) for _, name in labels],
                )
                for m in measures
            ]
        )
    ).alias("_m")
    out_names = ["n_number", "n_hash", "n_star", "n_double_star", "n_junk", "n_null"]
    return per_year.select("year", "n_cells", stacked).select(
        "year", F.col("_m.measure").alias("measure"), "n_cells",
        *[F.col(f"_m.{n}").alias(n) for n in out_names],
    )


def area_group_coverage(area_rows: DataFrame) -> DataFrame:
    """Per year, area type and major group: areas reporting it, and with a median wage.

    Shows where area-level growth rests on few areas. The distinct counts are
    planned as a first aggregate on (group keys, area), pre-reduced in every
    task, so a dominant area type is never counted in one place row by row.
    """
    return area_rows.groupBy("year", "AREA_TYPE", "OCC_CODE", "sector_label").agg(
        F.count_distinct("AREA").alias("areas"),
        F.count_distinct(F.when(F.col("A_MEDIAN").isNotNull(), F.col("AREA"))).alias("areas_with_median"),
    )


ANNUALIZED_COLUMNS = (
    "year", "OCC_CODE", "sector_label", "A_MEDIAN", "TOT_EMP", "wage_growth_pct", "emp_growth_pct",
    "wage_cagr_pct", "emp_cagr_pct",
)


def wage_growth_annualized(
    panel: DataFrame, base_year: int = config.BASE_YEAR, base_panel: DataFrame | None = None
) -> DataFrame:
    """Growth since the base year beside its compound yearly rate.

    Rows and the base-year join are those of ``wage_growth``; the yearly rate
    spreads the change over ``year - base_year`` years, so growth over
    different spans can be compared. Null for the base year itself and when
    either value is missing or not positive.
    """
    joined = baseline_join(
        panel, ["OCC_CODE"], "year", base_year, ["A_MEDIAN", "TOT_EMP"], base_rows=base_panel
    )
    span = F.col("year") - F.lit(base_year)
    return growth_columns(joined, GROWTH_PAIRS).withColumns(
        {
            "wage_cagr_pct": round_half_even(compound_rate("A_MEDIAN", "base_A_MEDIAN", span), 2),
            "emp_cagr_pct": round_half_even(compound_rate("TOT_EMP", "base_TOT_EMP", span), 2),
        }
    ).select(*ANNUALIZED_COLUMNS)
