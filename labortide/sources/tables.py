"""Raw study tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from labortide.sources.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Columns a raw table can't do without; any other one it lacks is read as null.
REQUIRED = {
    "wage_estimates": ("source_file", "AREA_TYPE", "NAICS_TITLE", "O_GROUP", "OCC_CODE"),
    "model_catalog": ("model", "publication_date"),
    "postings_by_sector": ("row_no", "date", "market", "display_name", "variable", "postings_index"),
    "postings_aggregate": ("date", "market", "variable"),
    "sector_titles": ("row_no", "sector", "job_titles"),
}


def declared_columns(df: DataFrame, name: str) -> DataFrame:
    """A raw table's declared columns in their order and types, matched by trimmed header.

    Raises ``ValueError`` if a required column is missing; any other is null. A
    delivery order of another type, such as a place in a file, stays as it is.
    """
    headers = {c.strip(): c for c in reversed(df.columns)}
    if missing := [c for c in REQUIRED[name] if c not in headers]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")

    def declared(field: StructField) -> Column:
        if field.name not in headers:
            return F.lit(None).cast(field.dataType)
        found = df[f"`{headers[field.name]}`"]
        return found if isinstance(df.schema[headers[field.name]].dataType, StructType) else found.cast(field.dataType)

    return df.select(*[declared(f).alias(f.name) for f in RAW_SCHEMAS[name].fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared columns, in their order and types.

    The file's own header decides: names are matched after trimming, whatever
    their order. Catalyst still prunes unused columns and pushes filters into
    the scan.
    """
    return declared_columns(spark.read.parquet(table_path(tables_dir, name)), name)
