"""Streaming jobs: appended timelines and panels, and kept-current aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labortide import config
from labortide.functions import map_labels
from labortide.plans import postings, pressure, releases, wages
from labortide.plans.postings import CELL, PIVOT_COLUMNS, SECTOR_POSTINGS_COLUMNS
from labortide.sources.schemas import MONTHLY_PRESSURE, SECTOR_POSTINGS
from labortide.streaming.versions import BATCH_COLUMN, KeyedTable, Versions

FOLD_EVERY = 20  # batches of changes that readers of the sector table may have to merge


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, oldest file first.

    A batch takes up to ``files_per_batch`` files or about
    ``bytes_per_batch``. Every batch has costs of its own, so a size keeps
    those in proportion to the data however many files it comes in.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _append(
    df: DataFrame, out_path: str, checkpoint: str, name: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    """Append-only Parquet sink; its commit log makes each batch land once."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return _trigger(writer, available_now, interval).start(out_path)


def start_release_timeline(
    catalog: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each arriving catalog row the timeline admits, flagged and classified."""
    rows = releases.release_rows(catalog).select(*releases.TIMELINE_COLUMNS)
    return _append(rows, out_path, checkpoint, "release_timeline_stream", available_now, interval)


def start_national_postings(
    aggregate: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each arriving national new-postings row, bad dates kept as null."""
    rows = postings.national_postings(aggregate)
    return _append(rows, out_path, checkpoint, "national_postings_stream", available_now, interval)


def start_wage_panel(
    workbooks: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the panel rows of each arriving yearly workbook file.

    The file source records every file it has read in the checkpoint, so a
    workbook is processed once even across restarts; files of years outside
    the panel give no rows.
    """
    rows = wages.wage_panel(workbooks)
    return _append(rows, out_path, checkpoint, "wage_panel_incremental", available_now, interval)


def start_monthly_pressure(
    catalog: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the 75-month pressure table current as catalog rows arrive.

    Release counts per month are streaming aggregation state. The state has
    one entry per month of the admitted date range, so the complete table is
    small and each micro-batch hands all of it to ``foreachBatch``, which
    recomputes the calendar, scores and rolling means and replaces the output.
    A late row for an old month therefore updates that month and the rolling
    means after it. Each batch writes a table of its own below ``out_path``;
    ``read_monthly_pressure`` returns the latest finished one.
    """
    counts = pressure.monthly_counts(releases.release_rows(catalog))
    tables = Versions(out_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = tables.finished(batch.sparkSession)[-1:]
        tables.write(pressure.gap_free_pressure(batch), batch_id)
        if before:
            tables.drop_before(batch.sparkSession, before[0])

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName("monthly_pressure_stream")
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def read_monthly_pressure(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest finished table of ``start_monthly_pressure``."""
    tables = Versions(out_path)
    return tables.read(spark, tables.finished(spark)[-1:], MONTHLY_PRESSURE).drop(BATCH_COLUMN)


def start_sector_postings(
    postings_rows: DataFrame, titles: DataFrame, out_path: str, checkpoint: str,
    available_now: bool = False, interval: str | None = None, fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep the wide sector postings table current as postings rows arrive.

    Each cell's first non-null value by ``row_no`` is streaming aggregation
    state, so a later delivery never replaces an earlier value but fills a
    missing one, in whatever order rows arrive. In update mode a micro-batch
    carries only the cells it changed, which are upserted into the table below
    ``out_path``; ``read_current_cells`` returns its rows. Every ``fold_every``
    batches all changes are folded into one full table, so reading doesn't slow
    down with the age of the stream. Titles are a fixed lookup of one row per kept
    sector, broadcast into every batch.
    """
    dated = postings.dated_postings(postings_rows.where(F.col("display_name").isin(postings.kept_sectors())))
    aggs = []
    for var_value, out in PIVOT_COLUMNS.items():
        hit = (F.col("variable") == F.lit(var_value)) & F.col("postings_index").isNotNull()
        aggs.append(F.min_by(F.col("postings_index"), F.when(hit, F.col("row_no"))).alias(out))
    cells = dated.groupBy(*CELL).agg(*aggs)
    resolved = postings.sector_titles_resolved(titles).select("display_name", "job_titles")

    table = KeyedTable(out_path, SECTOR_POSTINGS, CELL)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = (
            batch.join(F.broadcast(resolved), "display_name", "left")
            .withColumn("sector_group", map_labels(F.col("display_name"), config.SECTOR_GROUPS))
            .select(*SECTOR_POSTINGS_COLUMNS)
        )
        table.upsert(changed, batch_id, fold_every)

    writer = (
        cells.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName("sector_postings_stream")
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def read_current_cells(spark: SparkSession, out_path: str) -> DataFrame:
    """The current table of ``start_sector_postings``, without cells whose values are all still null."""
    cells = KeyedTable(out_path, SECTOR_POSTINGS, CELL).current(spark)
    return cells.where(F.coalesce(*PIVOT_COLUMNS.values()).isNotNull())
