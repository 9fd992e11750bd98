"""Output tables that a stream keeps current while others read them.

Every batch writes a folder of its own and a finished folder never changes, so a
reader meets no gap. What newer folders make superfluous is removed later, as long
as the same run wrote it; a reader who has just listed the folders can still finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labortide.sources.storage import exists, listed, remove

BATCH_COLUMN = "batch_id"


class Versions:
    """Numbered folders below ``path``, one for each batch that wrote something."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.made: list[int] = []

    def folder(self, number: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={number}"

    def finished(self, spark: SparkSession) -> list[int]:
        """Numbers of all finished folders, ascending."""
        prefix = f"{BATCH_COLUMN}="
        found = [int(name.removeprefix(prefix)) for name in listed(spark, self.path) if name.startswith(prefix)]
        return sorted(n for n in found if exists(spark, f"{self.folder(n)}/_SUCCESS"))

    def write(self, df: DataFrame, number: int) -> None:
        """Write a folder, unless an earlier attempt at the batch has finished it."""
        if not exists(df.sparkSession, f"{self.folder(number)}/_SUCCESS"):
            df.write.mode("overwrite").parquet(self.folder(number))
            self.made.append(number)

    def read(self, spark: SparkSession, numbers: list[int], schema: StructType) -> DataFrame:
        """Rows of the given folders with their batch number."""
        if not numbers:
            return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
        rows = spark.read.option("basePath", self.path).parquet(*map(self.folder, numbers))
        return rows.select(*schema.names, F.col(BATCH_COLUMN).cast("long").alias(BATCH_COLUMN))

    def drop_before(self, spark: SparkSession, number: int) -> None:
        """Remove the folders of earlier batches that this object wrote."""
        for old in [n for n in self.made if n < number]:
            remove(spark, self.folder(old))
            self.made.remove(old)


class KeyedTable:
    """A table that batches upsert into, as changes since it was last written in full."""

    def __init__(self, path: str, schema: StructType, keys: tuple[str, ...]):
        self.schema, self.keys = schema, keys
        self.full = Versions(f"{path.rstrip('/')}/full")
        self.changes = Versions(f"{path.rstrip('/')}/changes")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of each key, from the last full table and the changes after it."""
        full = self.full.finished(spark)[-1:]
        newer = [n for n in self.changes.finished(spark) if not full or n > full[0]]
        rows = self.full.read(spark, full, self.schema).unionByName(self.changes.read(spark, newer, self.schema))
        rest = [c for c in self.schema.names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("latest"))
        return latest.select(*self.keys, "latest.*").select(*self.schema.names)

    def upsert(self, changed: DataFrame, number: int, fold_every: int) -> None:
        """Add a batch's changes; every so many batches fold all of them into a full table."""
        spark = changed.sparkSession
        self.changes.write(changed, number)
        if (number + 1) % fold_every == 0:
            before = self.full.finished(spark)[-1:]
            self.full.write(self.current(spark), number)
            # Readers may still be at the full table before this one and the changes after it.
            if before and before[0] < number:
                self.full.drop_before(spark, before[0])
                self.changes.drop_before(spark, before[0] + 1)
