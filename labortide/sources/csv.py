"""Header CSV outputs that survive a round trip.

The writer keeps leading and trailing spaces (Spark trims them on write by
default), quotes fields with commas, quotes or newlines and doubles embedded
quotes. Null is written as an empty field and the empty string as ``""``; the
reader sets ``nullValue`` to a NUL character so that only an unquoted empty
field becomes null and ``""`` stays empty text. A text value consisting of a
single NUL character cannot be told from null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NULL_TOKEN = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder, replacing what was there.

    Spark's commit protocol publishes the part files and a ``_SUCCESS`` marker
    only when every task has finished, so a stopped run leaves no marker and
    a rerun replaces the folder.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a header CSV folder with a declared schema; another header is an error.

    Without ``multi_line`` large files are divided among tasks, which needs texts
    without line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", _NULL_TOKEN)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
