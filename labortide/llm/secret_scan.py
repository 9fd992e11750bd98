"""Scan texts for credentials, each distinct text once per rule version.

Texts are content-addressed: a blob is the SHA-256 of a text. The ledger holds
one row per blob and rule version already scanned, with the spans found. A scan
looks only at pairs missing from the ledger and joins the findings back to
every document that carries the blob.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labortide.sources.storage import exists

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A secret's pattern; a match counts if its group has ``least`` characters.

    A changed rule needs a new version, or texts scanned before keep the old findings.
    """

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost non-overlapping matches as code-point ranges, end exclusive."""
        found = re.compile(self.pattern, self.flags).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        flags=re.IGNORECASE | re.ASCII,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]+", least=24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host_token", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}\b"),
)


def blobs_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``blob`` and ``text`` of every document; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """Ledger rows for the blob and rule-version pairs that ``ledger`` lacks.

    Copies of a text are scanned once, and blobs whose every rule version is in
    the ledger not at all.
    """
    # Copies are folded in every task, before they meet.
    distinct = blobs_of(docs).groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        distinct = distinct.withColumn("seen", F.lit(None).cast("array<string>"))
    else:
        current = [f"{r.name}:{r.version}" for r in rules]
        pair = F.concat_ws(":", "rule", "version")
        seen = ledger.where(pair.isin(current)).groupBy("blob").agg(F.collect_set(pair).alias("seen"))
        distinct = distinct.join(seen, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len(current))

    @F.pandas_udf("array<struct<rule:string,version:int,spans:array<struct<start:int,end:int>>>>")
    def scan(texts: pd.Series, seen: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [
                    {"rule": r.name, "version": r.version, "spans": [{"start": a, "end": b} for a, b in r.spans(text)]}
                    for r in rules
                    if done is None or f"{r.name}:{r.version}" not in done
                ]
                for text, done in zip(texts, seen, strict=True)
            ]
        )

    return distinct.select("blob", F.explode(scan("text", "seen")).alias("found")).select("blob", "found.*")


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The rows of all finished scans in ``ledger_dir``."""
    return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(ledger_dir)


def update_ledger(spark: SparkSession, docs: DataFrame, ledger_dir: str, rules=RULES) -> DataFrame:
    """Add what ``docs`` holds of unseen texts to the ledger in ``ledger_dir``; return the ledger.

    Every run writes a folder of its own, so runs at the same time don't disturb
    each other; texts that both scan are then listed twice, with equal findings.
    What a stopped run hasn't written is scanned by the next one.
    """
    ledger = read_ledger(spark, ledger_dir) if exists(spark, ledger_dir) else None
    scan_unseen(docs, ledger, rules).write.parquet(f"{ledger_dir}/{uuid.uuid4().hex}")
    return read_ledger(spark, ledger_dir)


def document_findings(docs: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """Every document with the spans found in its text: ``doc_id`` and ``found``,
    an array of (start, order, kind, end) in text order, ties in rule order.

    The order of ``rules`` is the order of kinds. Documents without findings
    have an empty array; repeated rows each get their own. Ledger rows that say
    the same twice count once.
    """
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.name}:{r.version}", i)])
    place = order[F.concat_ws(":", "rule", "version")]
    by_blob = (
        ledger.where(place.isNotNull() & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(
            F.sort_array(
                F.flatten(
                    F.collect_set(
                        F.transform(
                            "spans",
                            lambda s: F.struct(
                                s["start"].alias("start"), place.alias("place"), F.col("rule").alias("kind"), s["end"].alias("end")
                            ),
                        )
                    )
                )
            ).alias("found")
        )
    )
    joined = blobs_of(docs).select("doc_id", "blob").join(by_blob, "blob", "left")
    return joined.select("doc_id", F.coalesce("found", F.array()).alias("found"))
