"""Release catalog: parsing, milestone flags, domains and the dated timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide import config
from labortide.functions import classify_first_match, keyword_flag, parse_date_lenient, split_names

TIMELINE_COLUMNS = (
    "model", "organization", "domain", "task", "publication_date",
    "model_accessibility", "organization_categorization", "open_model_weights",
    "is_milestone", "domain_simplified",
)


def flag_catalog(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its date parsed and its flags added.

    ``publication_date`` becomes a date (null unless it is a real
    ``yyyy-MM-dd`` day), the raw text is kept as ``publication_date_text``,
    and ``is_milestone``, ``domain_simplified`` and ``in_range`` are added.
    All of it is a narrow projection, so it runs inside the scan's stage.
    """
    parsed = parse_date_lenient(F.col("publication_date"))
    return catalog.select(
        *[c for c in catalog.columns if c != "publication_date"],
        F.col("publication_date").alias("publication_date_text"),
        parsed.alias("publication_date"),
        keyword_flag(F.col("model"), config.MILESTONE_KEYWORDS).alias("is_milestone"),
        classify_first_match(F.col("domain"), config.DOMAIN_RULES, config.DOMAIN_DEFAULT).alias(
            "domain_simplified"
        ),
        F.coalesce(
            parsed.between(F.lit(config.RELEASE_START), F.lit(config.RELEASE_END)), F.lit(False)
        ).alias("in_range"),
    )


def release_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows admitted to the timeline, flagged; repeats stay."""
    return flag_catalog(catalog).where(F.col("in_range"))


def release_timeline(catalog: DataFrame, ordered: bool = True) -> DataFrame:
    """Date-bounded release timeline with milestone flag and simplified domain."""
    out = release_rows(catalog).select(*TIMELINE_COLUMNS)
    return out.orderBy("publication_date") if ordered else out


def release_catalog_flags(catalog: DataFrame) -> DataFrame:
    """Every catalog row with parsed date, flags and whether the timeline admits it."""
    return flag_catalog(catalog).select(
        "model", "publication_date", "is_milestone", "domain_simplified", "in_range"
    )


def release_date_rejects(catalog: DataFrame) -> DataFrame:
    """Catalog rows the timeline drops, all raw columns kept, with the reason.

    ``missing``: no date text; ``invalid``: text that is not a real
    ``yyyy-MM-dd`` day (empty text included); ``before_range`` and
    ``after_range``: a valid date outside the timeline's bounds.
    """
    text = F.col("publication_date")
    parsed = parse_date_lenient(text)
    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(parsed < F.lit(config.RELEASE_START), F.lit("before_range"))
        .when(parsed > F.lit(config.RELEASE_END), F.lit("after_range"))
    )
    return catalog.select(*catalog.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def release_timeline_summary(timeline: DataFrame) -> DataFrame:
    """One row: timeline rows, milestones, earliest and latest date."""
    return timeline.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_milestone")).alias("milestones"),
        F.min("publication_date").alias("min_date"),
        F.max("publication_date").alias("max_date"),
    )


def release_domain_counts(timeline: DataFrame) -> DataFrame:
    """Releases and milestones per simplified domain present."""
    return timeline.groupBy("domain_simplified").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.col("is_milestone")).alias("milestones"),
    )


def explode_names(df: DataFrame, source: str, out: str) -> DataFrame:
    """One row per distinct trimmed, non-empty name of a comma-joined column.

    A null or empty list gives no row. The generator runs per row inside the
    scan's stage; nothing is shuffled here.
    """
    return df.withColumn(out, F.explode(split_names(F.col(source))))


def release_organization_counts(releases: DataFrame) -> DataFrame:
    """Per developing organization: releases, milestones, first and last date.

    A release with several organizations counts once for each. The grouping
    is a hash aggregate with a partial step before the shuffle, so an
    organization holding a large share of rows is pre-reduced in every task.
    """
    per_org = explode_names(releases, "organization", "_org")
    return per_org.groupBy(F.col("_org").alias("organization")).agg(
        F.count("model").alias("releases"),
        F.count_if(F.col("is_milestone")).alias("milestones"),
        F.min("publication_date").alias("first_date"),
        F.max("publication_date").alias("last_date"),
    )
