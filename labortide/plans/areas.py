"""Changes within areas, split into their causes, and the table that joins the whole study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import clean_numeric, map_labels, trim_text
from labortide.operators.tables import trimmed_equals
from labortide.plans.overlays import year_pressure
from labortide.plans.wages import workbook_scan

NATION = "99"
SPAN = (config.BASE_YEAR, config.LEADER_YEAR)


def in_year(value: Column, year: int) -> Column:
    """The largest value of a group in one year."""
    return F.max(F.when(F.col("year") == year, value))


def wage_change_decomposition(wages: DataFrame, span: Sequence[int] = SPAN) -> DataFrame:
    """Each group's change in mean pay per area: occupations paying more, or employment moving between them.

    Compared are detailed occupations with employment and a mean wage in both years;
    of repeated rows the largest values count. The pay effect is the change in wages
    at mean shares of employment, the mix effect the change in shares at mean wages;
    together they are the whole change. Both follow from six sums per area and group,
    so rows are reduced to occupations, then to groups, before anything is divided.
    """
    prefixes = [(code[:2], label) for code, label in config.OCCUPATION_GROUPS]
    code = trim_text("OCC_CODE")
    scope = trimmed_equals({"NAICS_TITLE": config.CROSS_INDUSTRY_TITLE, "O_GROUP": "detailed"})
    rows = (
        workbook_scan(wages, span)
        .where(scope)
        .select(
            "year",
            trim_text("AREA").alias("AREA"),
            code.alias("OCC_CODE"),
            clean_numeric("TOT_EMP").alias("jobs"),
            clean_numeric("A_MEAN").alias("wage"),
        )
    )
    first, last = span
    compared = (
        rows.groupBy("AREA", "OCC_CODE", map_labels(F.substring("OCC_CODE", 1, 2), prefixes).alias("sector_label"))
        .agg(
            in_year(F.col("jobs"), first).alias("jobs_0"),
            in_year(F.col("jobs"), last).alias("jobs_1"),
            in_year(F.col("wage"), first).alias("wage_0"),
            in_year(F.col("wage"), last).alias("wage_1"),
        )
        .where("sector_label is not null and jobs_0 > 0 and jobs_1 > 0 and wage_0 is not null and wage_1 is not null")
    )
    paid = {f"paid_{j}{w}": F.sum(F.col(f"jobs_{j}") * F.col(f"wage_{w}")) for j in (0, 1) for w in (0, 1)}
    sums = compared.groupBy("AREA", "sector_label").agg(
        F.count(F.lit(1)).alias("occupations"),
        F.sum("jobs_0").alias("all_0"),
        F.sum("jobs_1").alias("all_1"),
        *[total.alias(name) for name, total in paid.items()],
    )
    # Mean wage at the employment of one year and the wages of either.
    at = {(j, w): F.col(f"paid_{j}{w}") / F.col(f"all_{j}") for j in (0, 1) for w in (0, 1)}
    pay = (at[0, 1] - at[0, 0] + at[1, 1] - at[1, 0]) / 2
    mix = (at[1, 0] - at[0, 0] + at[1, 1] - at[0, 1]) / 2
    return sums.select(
        "AREA",
        "sector_label",
        "occupations",
        at[0, 0].alias(f"mean_wage_{first}"),
        at[1, 1].alias(f"mean_wage_{last}"),
        pay.alias("pay_effect"),
        F.when(F.col("occupations") == 1, 0.0).otherwise(mix).alias("mix_effect"),
    )


def employment_shift_share(area_rows: DataFrame, span: Sequence[int] = SPAN, nation: str = NATION) -> DataFrame:
    """Each area's change in employment per group: national growth, the group's own course, what is local.

    ``area_rows`` holds the six groups' employment in every area. A group is compared
    where both years are known, in the area and in the nation. The nation has one row
    per group, so it is broadcast.
    """
    first, last = span
    both = (
        area_rows.groupBy("AREA", "OCC_CODE", "sector_label")
        .agg(in_year(F.col("TOT_EMP"), first).alias("before"), in_year(F.col("TOT_EMP"), last).alias("after"))
        .where("before > 0 and after is not null")
    )
    country = both.where(F.col("AREA") == nation)
    all_groups = country.agg((F.sum("after") / F.sum("before") - 1).alias("all_growth"))
    country = country.select("OCC_CODE", (F.col("after") / F.col("before") - 1).alias("growth")).crossJoin(all_groups)
    jobs, growth, all_growth = F.col("before"), F.col("growth"), F.col("all_growth")
    return (
        both.where(F.col("AREA") != nation)
        .join(F.broadcast(country), "OCC_CODE")
        .select(
            "AREA",
            "sector_label",
            jobs.alias(f"emp_{first}"),
            (F.col("after") - jobs).alias("change"),
            (jobs * all_growth).alias("national_effect"),
            (jobs * (growth - all_growth)).alias("group_effect"),
            (F.col("after") - jobs - jobs * growth).alias("local_effect"),
        )
    )


def market_area(market: Column) -> Column:
    """Area code of a postings market: the nation, a metro area, or the market's own name."""
    metro = F.regexp_extract(market, r"^US-([0-9]{5})\z", 1)
    return F.when(market == "US", NATION).when(metro != "", metro).otherwise(market)


def labor_market_panel(
    sector: DataFrame, growth_by_area: DataFrame, pressure: DataFrame, years: Sequence[int] = config.WAGE_YEARS
) -> DataFrame:
    """Hiring, wages, employment and release pressure for every area, group and year.

    Postings are daily and wages yearly, and either side may lack a row. Both are
    stacked and reduced together by year, area and group, so no row is lost or
    repeated as in a join. Days and sectors of a group count equally; of repeated
    wage rows each column takes its largest value. Pressure is the year's sum over
    the calendar, the same everywhere.
    """
    measures = ("A_MEDIAN", "TOT_EMP", "wage_growth_pct", "emp_growth_pct")
    hiring = sector.select(
        F.year("date").cast("long").alias("year"),
        market_area(F.col("market")).alias("AREA"),
        F.col("sector_group").alias("sector_label"),
        "new_postings_index",
    )
    pay = growth_by_area.select("year", "AREA", "sector_label", *measures)
    return (
        hiring.unionByName(pay, allowMissingColumns=True)
        .where(F.col("year").isin(list(years)))
        .groupBy("year", "AREA", "sector_label")
        .agg(F.avg("new_postings_index").alias("new_postings_mean"), *[F.max(m).alias(m) for m in measures])
        .join(F.broadcast(year_pressure(pressure)), "year", "left")
    )
