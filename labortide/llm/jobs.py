"""Corpus jobs: each reads a folder of tables and returns one row per document.

Where a job's result includes digests, they let two runs be compared without
moving texts or long lists; the operators behind the jobs return those in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labortide.llm import (
    benchmark_leaks,
    language,
    licenses,
    near_duplicates,
    periodic_runs,
    pieces,
    quality,
    ranked_search,
    repeated_lines,
    repeated_passages,
    secret_scan,
    token_counts,
    word_ids,
)
from labortide.sources.storage import work_dir
from labortide.sources.tables import table_path

TOKEN_LIMIT = 512
LABEL_FOLDS = 5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every text and whether decoding them gives it back."""
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents")
    return pieces.encoded_and_checked(docs, model_file)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document left after removing passages that stand earlier."""
    found = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of 512."""
    counts = token_counts.token_counts(
        table(spark, tables_dir, "documents"), file or tokenizer_file("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every text, counted by kind, with their places.

    The ledger lies below the shared checkpoint folder and serves later runs over any tables.
    """
    docs = table(spark, tables_dir, "documents")
    ledger = secret_scan.update_ledger(spark, docs, work_dir(spark, "secret_ledger"))
    found = secret_scan.document_findings(docs, ledger)
    base = [r.name for r in secret_scan.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, base),
        sha256(listed(F.filter("found", lambda x: x["kind"].isin(base)))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and whose."""
    found = benchmark_leaks.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    hits = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document left after removing those that stand earlier."""
    found = repeated_lines.remove_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", sha256(F.col("kept_text")).alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.where(fold != 0).select("doc_id", "text", "lang"))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def quality_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and the verdict of its own and host rules."""
    return quality.quality_verdicts(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed",
        "host_rate",
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document and how much of it they may govern."""
    found = licenses.license_scan(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.get("starts", F.lit(0)).alias("first_word"),
        F.get("starts", F.size("starts") - 1).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        # One clear notice is worth more than several that compete.
        F.when(F.size("labels") > 0, 1 / F.size("labels")).otherwise(0.0).cast("double").alias("score"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_word_ids(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Token ids of every text in a vocabulary of words, and the text they decode to."""
    file = file or tokenizer_file("word_bpe_49k.json")
    encoded = word_ids.encode_words(table(spark, tables_dir, "documents"), file)
    return word_ids.with_decoded(encoded, file).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("piece_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def run_figures(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, the one with most periods, and what is left without repeats."""

    def more_periods(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), more_periods)
    return (
        periodic_runs.collapse_runs(docs)
        .withColumn("top", top)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.start",
            "top.length",
            "top.period",
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            sha256(F.array_join(listed, "")).alias("runs_sha256"),
            sha256(F.col("kept_text")).alias("collapsed_sha256"),
        )
    )
