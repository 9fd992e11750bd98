"""What the example jobs of hiring sectors pay, by the occupation with the most similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import clean_numeric, split_names, trim_text
from labortide.operators.tables import trimmed_equals
from labortide.plans.wages import workbook_scan

DETAILED = "detailed"


def name_words(name: Column) -> Column:
    """Distinct lower-case words of a name, without a plural s."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.regexp_replace(F.lower(w), r"(?<=.)s\z", "")))


def occupations(wages: DataFrame, year: int = config.LEADER_YEAR) -> DataFrame:
    """Code, title and median wage of the nation's detailed occupations; the largest wage where rows repeat."""
    scope = {"AREA_TYPE": config.NATIONAL_AREA_TYPE, "NAICS_TITLE": config.CROSS_INDUSTRY_TITLE, "O_GROUP": DETAILED}
    rows = workbook_scan(wages, [year]).where(trimmed_equals(scope) & F.col("OCC_TITLE").isNotNull())
    return rows.groupBy(trim_text("OCC_CODE").alias("OCC_CODE"), "OCC_TITLE").agg(
        F.max(clean_numeric("A_MEDIAN")).alias("A_MEDIAN")
    )


def job_title_wages(titles: DataFrame, wages: DataFrame) -> DataFrame:
    """Each sector's job titles with the occupation that shares most of their words.

    Similarity is the share of common words among all distinct words of both
    names. Names meet only by a common word, so no title is compared with every
    occupation. A title that shares no word has similarity 0 and no occupation.
    Ties go to the smallest code, then the smallest title.
    """
    latest = titles.groupBy("sector").agg(F.max_by("job_titles", "row_no").alias("names"))
    jobs = latest.select("sector", F.explode(split_names("names")).alias("job_title"))
    distinct = jobs.select("job_title").distinct().withColumn("words", name_words(F.col("job_title")))
    named = occupations(wages).withColumn("words", name_words(F.col("OCC_TITLE")))
    wanted = distinct.select("job_title", F.size("words").alias("n_job"), F.explode("words").alias("word"))
    offered = named.select("OCC_CODE", "OCC_TITLE", "A_MEDIAN", F.size("words").alias("n_occ"), F.explode("words").alias("word"))
    met = wanted.join(offered, "word").groupBy("job_title", "n_job", "OCC_CODE", "OCC_TITLE", "A_MEDIAN", "n_occ").count()
    similarity = F.col("count") / (F.col("n_job") + F.col("n_occ") - F.col("count"))
    best = met.groupBy("job_title").agg(
        F.min(F.struct((-similarity).alias("distance"), "OCC_CODE", "OCC_TITLE", "A_MEDIAN")).alias("best")
    )
    return jobs.join(best, "job_title", "left").select(
        "sector", "job_title", "best.OCC_CODE", "best.OCC_TITLE", "best.A_MEDIAN",
        F.coalesce(-F.col("best.distance"), F.lit(0.0)).alias("similarity"),
    )
