"""One callable per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw study tables as Parquet
(``wage_estimates``, ``model_catalog``, ``postings_by_sector``,
``postings_aggregate``, ``sector_titles``). Jobs that publish one of the six
outputs write it as a header CSV folder and return it as read back from there.
With ``out_dir`` they replace the output in that folder; without it each call
writes to a folder of its own below the shared checkpoint folder (see
``labortide.sources.storage``), which leaves earlier results readable.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labortide import config
from labortide.functions import parse_date_lenient
from labortide.plans import (
    areas,
    changes,
    courses,
    effects,
    job_titles,
    overlays,
    postings,
    pressure,
    quality,
    releases,
    wages,
)
from labortide.sources.csv import read_csv, write_csv
from labortide.sources.raw_csv import delivered, read_delivery
from labortide.sources.schemas import MODEL_CATALOG, OUTPUT_SCHEMAS
from labortide.sources.storage import exists, work_dir
from labortide.sources.tables import read_table
from labortide.sources.workbooks import read_workbooks

REJECTS_SCHEMA = StructType([*MODEL_CATALOG.fields, StructField("reason", StringType())])
ALL_SCHEMAS = OUTPUT_SCHEMAS | {"release_date_rejects": REJECTS_SCHEMA}
WORKBOOKS = "wage_workbooks"  # folder of the yearly workbooks among the raw files


def outputs_dir(spark: SparkSession, tables_dir: str) -> str:
    """A new folder for outputs computed from ``tables_dir``.

    Every call has its own, so a later run never replaces the files behind a
    result already handed out, and two folders never share outputs.
    """
    digest = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return work_dir(spark, "outputs", digest, uuid.uuid4().hex)


def publish(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` as a header CSV folder, overwriting, and read it back."""
    write_csv(df, path)
    return read_csv(spark, path, schema)


def _publish_output(
    spark: SparkSession, tables_dir: str, name: str, df: DataFrame, out_dir: str | None = None
) -> DataFrame:
    folder = out_dir.rstrip("/") if out_dir else outputs_dir(spark, tables_dir)
    return publish(spark, df, f"{folder}/{name}", ALL_SCHEMAS[name])


# --- release catalog ---------------------------------------------------------------


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_catalog")


def _release_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_rows(_catalog(spark, tables_dir))


def release_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the release timeline output and return it in date order."""
    df = releases.release_timeline(_catalog(spark, tables_dir), ordered=False)
    return _publish_output(spark, tables_dir, "release_timeline", df, out_dir).orderBy("publication_date")


def release_catalog_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row with its parsed date, milestone flag, simplified domain and whether the timeline admits it."""
    return releases.release_catalog_flags(_catalog(spark, tables_dir))


def release_date_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined catalog rows beside the timeline output."""
    df = releases.release_date_rejects(_catalog(spark, tables_dir))
    return _publish_output(spark, tables_dir, "release_date_rejects", df, out_dir)


def release_timeline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: timeline rows, milestone releases and the earliest and latest publication date."""
    return releases.release_timeline_summary(_release_rows(spark, tables_dir))


def release_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases and milestone releases per simplified domain of the timeline."""
    return releases.release_domain_counts(_release_rows(spark, tables_dir))


def release_organization_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases, milestones and first and last date per developing organization; a shared release counts for each."""
    return releases.release_organization_counts(_release_rows(spark, tables_dir))


def csv_output_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the timeline as header CSV and read it back with its schema."""
    df = releases.release_timeline(_catalog(spark, tables_dir), ordered=False)
    path = f"{outputs_dir(spark, tables_dir)}/release_timeline"
    return publish(spark, df, path, OUTPUT_SCHEMAS["release_timeline"])


# --- release pressure --------------------------------------------------------------


def _pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pressure.gap_free_pressure(pressure.monthly_counts(_release_rows(spark, tables_dir)))


def monthly_pressure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 75-month pressure output and return it in month order."""
    df = _pressure(spark, tables_dir)
    return _publish_output(spark, tables_dir, "monthly_pressure", df, out_dir).orderBy("month")


def monthly_pressure_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free monthly pressure series, with 3-month mean, per simplified domain."""
    return pressure.monthly_pressure_by_domain(_release_rows(spark, tables_dir))


def monthly_pressure_by_accessibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free monthly pressure series, with 3-month mean, per model accessibility value."""
    return pressure.monthly_pressure_by_accessibility(_release_rows(spark, tables_dir))


def monthly_pressure_by_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free monthly pressure series, with 3-month mean, per developing organization."""
    return pressure.monthly_pressure_by_organization(_release_rows(spark, tables_dir))


def monthly_pressure_by_org_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free monthly pressure series, with 3-month mean, per organization category such as Industry or Academia."""
    return pressure.monthly_pressure_by_org_category(_release_rows(spark, tables_dir))


def top_pressure_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten months with the highest weighted pressure, ranked; the earlier month wins a tie."""
    return pressure.top_pressure_months(_pressure(spark, tables_dir))


def top_pressure_months_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simplified domain's ten months with the highest weighted pressure, ranked."""
    return pressure.top_pressure_months_by_domain(monthly_pressure_by_domain(spark, tables_dir))


def yearly_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months, release counts and weighted pressure summed per calendar year."""
    return pressure.yearly_pressure(_pressure(spark, tables_dir))


# --- wages -------------------------------------------------------------------------


def _wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wage_estimates")


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.wage_panel(_wages(spark, tables_dir))


def _growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    base_panel = wages.wage_panel(_wages(spark, tables_dir), [config.BASE_YEAR])
    return wages.wage_growth(_panel(spark, tables_dir), base_panel=base_panel)


def _growth_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wages.wage_growth_by_area(_wages(spark, tables_dir))


def wage_workbook_scan(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = config.WAGE_YEARS
) -> DataFrame:
    """All-text workbook rows of the chosen years, tagged with the year in the file name."""
    return wages.workbook_scan(_wages(spark, tables_dir), years)


def wage_estimates_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed wage rows of every area, industry and occupation for 2020-2024: trimmed keys, measures as numbers."""
    return wages.wage_estimates_clean(_wages(spark, tables_dir))


def wage_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wage panel output and return it."""
    return _publish_output(spark, tables_dir, "wage_panel", _panel(spark, tables_dir), out_dir)


def wage_growth(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wage growth output and return it."""
    return _publish_output(spark, tables_dir, "wage_growth", _growth(spark, tables_dir), out_dir)


def wage_panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows and distinct occupation codes per year, years without rows included."""
    return wages.wage_panel_summary(_panel(spark, tables_dir))


def wage_panel_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and occupation pairs repeated in the panel; each repeat multiplies growth rows."""
    return wages.wage_panel_key_repeats(_panel(spark, tables_dir))


def wage_growth_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median wage and employment growth since 2020 of the six major groups in every area."""
    return _growth_by_area(spark, tables_dir)


def wage_growth_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National median wage and employment growth since 2020 of the six major groups within every industry."""
    return wages.wage_growth_by_industry(_wages(spark, tables_dir))


def wage_growth_detailed_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National cross-industry growth since 2020 of every occupation code, not only the six groups."""
    return wages.wage_growth_detailed_occupations(_wages(spark, tables_dir))


def growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group with the largest 2024 wage growth and the one with the largest 2024 employment growth."""
    return wages.growth_leaders(_growth(spark, tables_dir))


def growth_leaders_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every year, the group leading in wage growth and the one leading in employment growth."""
    return wages.growth_leaders_by_year(_growth(spark, tables_dir))


def growth_leaders_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every area, the group leading 2024 wage growth and the one leading 2024 employment growth."""
    return wages.growth_leaders_by_area(_growth_by_area(spark, tables_dir))


def wage_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th percentile, median and 90th percentile wage and their spread per group and year."""
    return wages.wage_range(_panel(spark, tables_dir))


def wage_range_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wage range of the six major groups in every area and year."""
    return wages.wage_range_by_area(_wages(spark, tables_dir))


def employment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment and its growth since 2020 per group and year."""
    return wages.employment_trend(_growth(spark, tables_dir))


def employment_trend_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment and its growth since 2020 of the six major groups in every area and year."""
    return wages.employment_trend_by_area(_growth_by_area(spark, tables_dir))


def occupation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and distinct occupation codes per workbook year and area type, zero years included."""
    return wages.occupation_counts(_wages(spark, tables_dir))


def approx_occupation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct occupation codes per workbook year and area type."""
    return wages.approx_occupation_counts(_wages(spark, tables_dir))


def wage_sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook year and measure: cells that are numbers, each missing-value marker, junk or null."""
    return wages.wage_sentinel_counts(_wages(spark, tables_dir))


def pressure_vs_wage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's wage growth since 2020 beside the summed release pressure of its year."""
    return overlays.pressure_vs_wage_growth(_growth(spark, tables_dir), _pressure(spark, tables_dir))


def pressure_vs_wage_growth_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every area, group and year: wage growth since 2020 beside the year's release pressure."""
    return overlays.pressure_vs_wage_growth_by_area(
        _growth_by_area(spark, tables_dir), _pressure(spark, tables_dir)
    )


# --- postings ----------------------------------------------------------------------


def _sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postings.sector_postings(
        read_table(spark, tables_dir, "postings_by_sector"), read_table(spark, tables_dir, "sector_titles")
    )


def _national(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postings.national_postings(read_table(spark, tables_dir, "postings_aggregate"))


def sector_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sector postings output and return it."""
    return _publish_output(spark, tables_dir, "sector_postings", _sector(spark, tables_dir), out_dir)


def national_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the national postings output and return it."""
    return _publish_output(spark, tables_dir, "national_postings", _national(spark, tables_dir), out_dir)


def postings_pivot_all_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide daily new and total postings index for every market and delivered sector, without the allow-list."""
    return postings.postings_pivot_all_sectors(read_table(spark, tables_dir, "postings_by_sector"))


def sector_titles_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example job titles for each kept sector, by direct match or one alias hop."""
    return postings.sector_titles_resolved(read_table(spark, tables_dir, "sector_titles"))


def rolling_postings_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-observation mean of each sector series' new postings index."""
    return postings.rolling_postings_index(_sector(spark, tables_dir))


def postings_cell_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings cells delivered more than once: rows, disagreeing values and the value the pivot keeps."""
    return postings.postings_cell_conflicts(read_table(spark, tables_dir, "postings_by_sector"))


def postings_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings rows with a null or invalid date from both postings tables."""
    return postings.postings_date_rejects(
        read_table(spark, tables_dir, "postings_by_sector"), read_table(spark, tables_dir, "postings_aggregate")
    )


def sector_postings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: sector output rows, date range, sectors and markets."""
    return postings.sector_postings_summary(_sector(spark, tables_dir))


def national_postings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: national output rows and date range."""
    return postings.national_postings_summary(_national(spark, tables_dir))


def postings_pressure_overlay(
    spark: SparkSession, tables_dir: str, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Each dated national postings value within [lo, hi] beside its month's release pressure."""
    return overlays.postings_pressure_overlay(_national(spark, tables_dir), _pressure(spark, tables_dir), lo, hi)


def sector_pressure_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector row beside the release pressure of its month."""
    return overlays.sector_pressure_overlay(_sector(spark, tables_dir), _pressure(spark, tables_dir))


def sector_overlay(
    spark: SparkSession, tables_dir: str, selected: Sequence[str] | None = None
) -> DataFrame:
    """Chosen sectors' daily index beside the national new-postings index of the same date and market."""
    return overlays.sector_overlay(_sector(spark, tables_dir), _national(spark, tables_dir), selected)


def sector_postings_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean new and total index of every kept sector series."""
    return overlays.sector_postings_monthly(_sector(spark, tables_dir))


def postings_pressure_lag_correlation(spark: SparkSession, tables_dir: str, max_lag: int = 6) -> DataFrame:
    """Correlation of each sector series with release pressure 0..max_lag months earlier."""
    monthly = overlays.sector_postings_monthly(_sector(spark, tables_dir))
    return overlays.postings_pressure_lag_correlation(monthly, _pressure(spark, tables_dir), max_lag)


def sector_postings_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sector series against their value about a year earlier, as a percent change."""
    return postings.sector_postings_yoy(_sector(spark, tables_dir))


def domain_pressure_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simplified domain's percent of the month's weighted pressure."""
    return pressure.domain_pressure_share(pressure.monthly_pressure_by_domain(_release_rows(spark, tables_dir)))


def area_group_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas reporting each major group per year and area type."""
    return wages.area_group_coverage(wages.area_group_rows(_wages(spark, tables_dir)))


def wage_growth_annualized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel growth since the base year and its compound yearly rate."""
    base_panel = wages.wage_panel(_wages(spark, tables_dir), [config.BASE_YEAR])
    return wages.wage_growth_annualized(_panel(spark, tables_dir), base_panel=base_panel)


# --- analyses over several tables --------------------------------------------------


def pressure_effect_on_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector group, how far new postings move with release pressure, apart from levels and a trend."""
    return effects.pressure_effect_on_postings(_sector(spark, tables_dir), _pressure(spark, tables_dir))


def pressure_surge_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' new postings in the three months before and after the ten strongest release months."""
    surges = pressure.top_pressure_months(_pressure(spark, tables_dir))
    return effects.pressure_surge_response(_sector(spark, tables_dir), surges)


def postings_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' deepest fall in new postings from an earlier peak, and when it recovered."""
    return effects.postings_drawdown(_sector(spark, tables_dir))


def wage_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in mean pay per area and group: occupations paying more, or employment moving between them."""
    return areas.wage_change_decomposition(_wages(spark, tables_dir))


def employment_shift_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in employment per area and group: national growth, the group's own course, what is local."""
    rows = wages.area_group_rows(_wages(spark, tables_dir), areas.SPAN)
    return areas.employment_shift_share(rows)


def labor_market_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hiring, wages, employment and release pressure for every area, group and year."""
    return areas.labor_market_panel(
        _sector(spark, tables_dir), _growth_by_area(spark, tables_dir), _pressure(spark, tables_dir)
    )


def postings_level_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each sector's hiring moved to a new level, and how much that shift explains."""
    return courses.postings_level_shift(_sector(spark, tables_dir))


def postings_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New postings of each series for the coming year, and the same forecast a year earlier beside what came."""
    return courses.postings_forecast(_sector(spark, tables_dir))


def knowledge_work_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hiring in knowledge work against all other sectors, month by month, beside release pressure."""
    pivot = postings.postings_pivot_all_sectors(read_table(spark, tables_dir, "postings_by_sector"))
    return courses.knowledge_work_gap(pivot, _pressure(spark, tables_dir))


def job_title_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sector's example jobs pay, by the occupation with the most similar name."""
    return job_titles.job_title_wages(read_table(spark, tables_dir, "sector_titles"), _wages(spark, tables_dir))


def wage_growth_by_area_annualized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth since 2020 in every area beside the compound yearly rates."""
    return wages.wage_growth_by_area_annualized(_wages(spark, tables_dir))


# --- quality -----------------------------------------------------------------------

def raw_null_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of null values in every column of every raw table."""
    return quality.union_all(
        [quality.null_shares(read_table(spark, tables_dir, t), t) for t in config.RAW_TABLES]
    )


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table: rows, date range of its date column and sparse columns."""
    frames = []
    for t in config.RAW_TABLES:
        date_col = config.RAW_DATE_COLUMNS.get(t)
        date = parse_date_lenient(F.col(date_col)) if date_col else None
        frames.append(quality.profile(read_table(spark, tables_dir, t), t, date))
    return quality.union_all(frames)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and repeated rows, ignoring the delivery-order column."""
    return quality.union_all(
        [
            quality.distinct_rows(read_table(spark, tables_dir, t), t, ignore=[config.ORDER_COLUMN])
            for t in config.RAW_TABLES
        ]
    )


def _outputs_in_memory(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "release_timeline": releases.release_timeline(_catalog(spark, tables_dir), ordered=False),
        "wage_panel": _panel(spark, tables_dir),
        "sector_postings": _sector(spark, tables_dir),
        "national_postings": _national(spark, tables_dir),
        "monthly_pressure": _pressure(spark, tables_dir),
        "wage_growth": _growth(spark, tables_dir),
    }


def output_null_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of nulls in every column of each of the six outputs, with the sparse flag."""
    outs = _outputs_in_memory(spark, tables_dir)
    return quality.union_all(
        [quality.null_shares(df, name, config.SPARSE_THRESHOLD) for name, df in outs.items()]
    )


def _read_output(spark: SparkSession):
    return lambda name, path: read_csv(spark, path, OUTPUT_SCHEMAS[name])


def report_on(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quality report over the six outputs as found in ``out_dir``.

    Outputs not written there (or left unfinished) are reported as missing.
    """
    outputs = {name: f"{out_dir.rstrip('/')}/{name}" for name in config.OUTPUT_TABLES}
    return quality.quality_report(spark, outputs, _read_output(spark))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six outputs afresh from ``tables_dir`` and report on them."""
    base = outputs_dir(spark, tables_dir)
    for name, df in _outputs_in_memory(spark, tables_dir).items():
        write_csv(df, f"{base}/{name}")
    return report_on(spark, base)


def refresh_from(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every output whose raw tables are in ``raw`` and report on all six.

    Each output is a header CSV folder replaced as a whole. Steps that build
    on an earlier output (monthly pressure on the timeline, growth on the
    panel) read it back from its folder, so a rerun after a stop recomputes
    everything from the raw tables and the written files alone.
    """

    def write(name: str, df: DataFrame) -> DataFrame:
        return publish(spark, df, f"{out_dir.rstrip('/')}/{name}", OUTPUT_SCHEMAS[name])

    if "model_catalog" in raw:
        timeline = write("release_timeline", releases.release_timeline(raw["model_catalog"], ordered=False))
        write("monthly_pressure", pressure.gap_free_pressure(pressure.monthly_counts(timeline)))
    if "wage_estimates" in raw:
        write("wage_growth", wages.wage_growth(write("wage_panel", wages.wage_panel(raw["wage_estimates"]))))
    if "postings_by_sector" in raw and "sector_titles" in raw:
        write("sector_postings", postings.sector_postings(raw["postings_by_sector"], raw["sector_titles"]))
    if "postings_aggregate" in raw:
        write("national_postings", postings.national_postings(raw["postings_aggregate"]))
    return report_on(spark, out_dir)


def refresh(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Recompute the six outputs into ``out_dir`` and report on them."""
    return refresh_from(spark, {t: read_table(spark, tables_dir, t) for t in config.RAW_TABLES}, out_dir)


def refresh_changes(spark: SparkSession, earlier_dir: str, later_dir: str, changes_dir: str) -> DataFrame:
    """How many rows of each output a later refresh added, removed or left as they were.

    Both folders hold the outputs of a refresh and stay as they are. The rows that
    differ are written to ``changes_dir``, one folder per output: ``added`` is the
    number of copies more than before, negative for removed ones.
    """
    read, counts = _read_output(spark), []
    for name in config.OUTPUT_TABLES:
        before, after = (read(name, f"{d.rstrip('/')}/{name}") for d in (earlier_dir, later_dir))
        found = changes.row_changes(before, after)
        write_csv(changes.added_and_removed(found), f"{changes_dir.rstrip('/')}/{name}")
        counts.append(changes.change_counts(found, name))
    return quality.union_all(counts)


def wage_panel_from_workbooks(spark: SparkSession, workbooks_dir: str) -> DataFrame:
    """The wage panel from the yearly ``.xlsx`` workbooks as downloaded."""
    return wages.wage_panel(read_workbooks(spark, workbooks_dir, wages.PANEL_COLUMNS))


def refresh_from_files(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """Make the outputs from the files as downloaded: raw CSV files and yearly ``.xlsx`` workbooks.

    A table whose files are absent is no error: the outputs that need it are
    reported as missing, unless an earlier run left them in ``out_dir``.
    """
    raw = {t: read_delivery(spark, files_dir, t) for t in config.RAW_TABLES if delivered(spark, files_dir, t)}
    workbooks = f"{files_dir.rstrip('/')}/{WORKBOOKS}"
    if exists(spark, workbooks):
        raw["wage_estimates"] = read_workbooks(spark, workbooks)
    return refresh_from(spark, raw, out_dir)


def sector_postings_from_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """The sector postings table from raw CSV files, whose order stands for that of delivery."""
    return postings.sector_postings(
        read_delivery(spark, files_dir, "postings_by_sector"), read_delivery(spark, files_dir, "sector_titles")
    )


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and write all six outputs, then return the quality report."""
    return refresh(spark, tables_dir, outputs_dir(spark, tables_dir))

