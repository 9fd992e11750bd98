"""Remove passages that repeat across documents by relative Lempel-Ziv parsing.

The corpus itself is the reference. Its phrases (runs of ``window`` consecutive
words) are indexed in blocks dealt out by phrase hash, each phrase with the
place where it first stands. A document is then parsed greedily from left to
right against all blocks: a factor starts at the first phrase that stands
earlier in the reference and reaches as far as phrases keep doing so. A factor
ends where the check of the next phrase fails. Factors are by construction at
least one window long and are the document's duplicate spans.

Most phrases of a corpus stand in it once. To keep them out of the index, each
phrase has an anchor, the smallest hash among the short word runs in it. Equal
phrases have equal anchors, and neighbouring phrases mostly share theirs, so
counting anchors is several times cheaper. Only phrases whose anchor occurs in
a second document are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, list_array, number_lists, small_batches, text_bytes, window_hashes, word_hashes

WINDOW = 20  # words of the shortest duplicate span
ANCHOR_WORDS = 8


def phrase_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Anchor of every phrase, by start position."""
    size = min(ANCHOR_WORDS, window)
    low, span, wanted = window_hashes(words, size), 1, window - size + 1
    if len(words) < window:
        return low[:0]
    while span < wanted:  # minima over runs of doubling length
        step = min(span, wanted - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions where a value differs from the one before it."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else values.astype(int)


def first_in_text(phrases: np.ndarray) -> np.ndarray:
    """Whether each phrase has no equal one before it in the same text."""
    ordered = np.sort(phrases)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.ones(len(phrases), bool)
    first = np.zeros(len(phrases), bool)
    first[np.unique(phrases, return_index=True)[1]] = True
    return first


def factors(repeated: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of the spans that repeated phrases cover."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return at, at
    breaks = np.flatnonzero(np.diff(at) > window)
    return at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [len(at) - 1]])] + window


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages that already stand earlier.

    Words are runs without ASCII white space. A word goes if it lies in a run of
    ``window`` words that also starts earlier: in a document with a smaller
    ``doc_id``, or before in the same one. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``spans`` (word positions, end exclusive) and ``kept_text``,
    the remaining words joined by single spaces. A null text has no words. Rows
    that share a ``doc_id`` count as one document, so a passage that stands in
    several of them may stay. A document with a null ``doc_id`` is compared with
    itself only.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Both uses of the texts by document share this one shuffle.
    texts = docs.select("doc_id", "text").where("doc_id is not null").repartition("doc_id")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [phrase_anchors(word_hashes((t or b"").split()), window) for t in text_bytes(batch, "text")]
            found = [np.unique(x[run_starts(x)]) for x in found]
            owners = column(batch, "doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            yield pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "anchor"])

    lone = (
        docs.select("doc_id", "text")
        .where("doc_id is not null")
        .mapInArrow(anchors, f"doc_id {id_type}, anchor long")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    candidates = texts.join(lone, "doc_id", "left")

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
        """Words, phrases, first in text, and whether a phrase may stand elsewhere."""
        for text, alone in zip(text_bytes(batch, "text"), number_lists(batch, "lone"), strict=True):
            words = (text or b"").split()
            numbers = word_hashes(words)
            phrases = window_hashes(numbers, window)
            anchors = phrase_anchors(numbers, window)
            starts = run_starts(anchors)  # neighbouring phrases mostly share their anchor
            shared = ~np.isin(anchors[starts], alone.astype(np.int64).view(np.uint64))
            shared = np.repeat(shared, np.diff(np.append(starts, len(anchors))))
            yield words, phrases, first_in_text(phrases), shared

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = [(p, np.flatnonzero(first & shared)) for _, p, first, shared in parts(batch)]
            owners = column(batch, "doc_id").take(pa.array(np.repeat(np.arange(len(at)), [len(x) for _, x in at])))
            phrases = np.concatenate([p[x] for p, x in at]).view(np.int64)
            places = np.concatenate([x for _, x in at]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([owners, pa.array(phrases), pa.array(places)], ["doc_id", "phrase", "place"])

    reference = (
        candidates.mapInArrow(index, f"doc_id {id_type}, phrase long, place int")
        .groupBy("phrase")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place"))
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("new"))
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept, spans = [], [], [], ([], [])
            known = column(batch, "doc_id").is_valid().to_pylist()
            rows = zip(parts(batch), number_lists(batch, "new"), known, strict=True)
            for (words, _, first, shared), new, has_id in rows:
                earlier = shared & has_id
                earlier[new[new < len(earlier)].astype(np.int64)] = False
                starts, ends = factors(earlier | ~first, window)
                left = 0
                rest: list[bytes] = []
                for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                    rest += words[left:a]
                    left = b
                rest += words[left:]
                counts.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
                spans[0].append(starts)
                spans[1].append(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    *[list_array(x, pa.int32()) for x in spans],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "starts", "ends", "kept_text"],
            )

    nameless = docs.where("doc_id is null").select(
        "doc_id", "text", *[F.lit(None).cast(f"array<{kind}>").alias(c) for c, kind in (("lone", "long"), ("new", "int"))]
    )
    parsed = candidates.join(reference, "doc_id", "left").union(nameless).mapInArrow(
        parse, f"doc_id {id_type}, n_words long, n_removed long, starts array<int>, ends array<int>, kept_text string"
    )
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return parsed.select("doc_id", "n_words", "n_removed", spans.alias("spans"), "kept_text")
