"""Raw tables read from header CSV files, as they are delivered.

Such files have no column for the order of their rows, yet that order decides
which of several values counts. It is taken from a row's place: files count in
the order of their names, then a row by its place in the file, however Spark
divides the reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from labortide import config
from labortide.functions import clean_numeric
from labortide.sources.csv import read_csv
from labortide.sources.schemas import RAW_SCHEMAS
from labortide.sources.storage import exists
from labortide.sources.tables import declared_columns

# Tables whose texts may hold line breaks. Their files are read whole by one task
# each; those of other tables are divided.
MULTI_LINE = ("model_catalog", "sector_titles")


def csv_path(csv_dir: str, name: str) -> str:
    return f"{csv_dir.rstrip('/')}/{name}.csv"


def delivered(spark: SparkSession, csv_dir: str, name: str) -> bool:
    """Whether the folder holds a table's CSV file or files."""
    return exists(spark, csv_path(csv_dir, name))


def read_delivery(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """A raw table from ``name.csv``, one file or a folder of them.

    Columns are found by trimmed header name; files of one table must agree on
    their header, or the read fails. Text stays as it is: an unquoted empty field
    is null, a quoted one empty text. What is no plain number is null in a number
    column. A table with a delivery-order column gets one from the rows' places.
    """
    path = csv_path(csv_dir, name)
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    rows = read_csv(spark, path, StructType([StructField(c, StringType()) for c in header]), name in MULTI_LINE)
    schema = RAW_SCHEMAS[name]
    order = []
    if config.ORDER_COLUMN in schema.names:
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
        order = [place.alias(config.ORDER_COLUMN)]
    numbers = {f.name for f in schema.fields if f.dataType == DoubleType()}
    held = [c for c in header if not (order and c.strip() == config.ORDER_COLUMN)]
    rows = rows.select(
        *order, *[(clean_numeric(F.col(f"`{c}`")) if c.strip() in numbers else F.col(f"`{c}`")).alias(c) for c in held]
    )
    return declared_columns(rows, name)
