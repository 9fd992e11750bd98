"""Language identification with string kernels.

Two texts are as similar as the character n-grams (of one to four characters)
that both contain, whatever their counts: a blended-spectrum presence kernel,
normalised by the number of n-grams in each text. A kernel ridge regression per
language is fitted on similarities to a few landmark texts (the Nystroem
approximation), and a text goes to the language with the highest score.

The n-grams of a text are hashed into a fixed number of slots, so the kernel is
an inner product of 0/1 rows and whole batches are scored by matrix products. A
long text would fill nearly all slots, so it is scored in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, small_batches
from labortide.operators.ranking import top_k_per_group

SLOTS = 1 << 13  # n-gram hashes
PIECE_CHARS = 20_000  # of a text scored at once, at most
LONGEST = 4  # characters of an n-gram
SAMPLE_ROWS = 2000  # labelled texts a model is fitted on, at most, spread evenly over languages
LANDMARKS = 200
RIDGE = 1e-2
STEEPNESS = 6.0  # of the scores' logistic comparison
UNKNOWN = "und"
ODD = np.uint32(0x9E3779B1)


def ngram_slots(text: str) -> np.ndarray:
    """Slots of all n-grams of the lower-cased text, repeats included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    parts, rolling = [], np.zeros(len(codes), np.uint32)
    for size in range(1, LONGEST + 1):
        if len(codes) < size:
            break
        rolling = rolling[: len(codes) - size + 1] * ODD + codes[size - 1 :] + np.uint32(size)
        parts.append((rolling ^ (rolling >> np.uint32(15))) * ODD >> shift)
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def presence(texts: list[str]) -> np.ndarray:
    """One 0/1 row per text, scaled to length one."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[ngram_slots(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def text_pieces(text: str) -> Iterator[str]:
    """Consecutive pieces of about equal length that hold a letter."""
    count = max(1, -(-len(text) // PIECE_CHARS))
    for i in range(count):
        piece = text[len(text) * i // count : len(text) * (i + 1) // count]
        if any(map(str.isalpha, piece)):
            yield piece


@dataclass(frozen=True)
class LanguageModel:
    """Landmark rows and the regression weights of each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of each language in a comparison of the regressions' values.

        Every text holds a letter; its shares are the mean of those of its pieces.
        """
        # The kernel is linear in its rows, so both products can be taken as one.
        slots = self.landmarks.T @ self.weights
        total = np.zeros((len(texts), len(self.languages)))
        pieces = ((row, piece) for row, text in enumerate(texts) for piece in text_pieces(text))
        for batch in batched(pieces, 200):
            rows, parts = zip(*batch, strict=True)
            values = presence(list(parts)) @ slots
            odds = np.exp(STEEPNESS * (values - values.max(1, keepdims=True)))
            np.add.at(total, list(rows), odds / odds.sum(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def fit(rows: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regressions, one language against the rest each."""
    languages = sorted(set(labels))
    landmarks = rows[np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int)]
    targets = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    near = (rows @ landmarks.T).astype(np.float64)
    between = (landmarks @ landmarks.T).astype(np.float64)
    system = near.T @ near + RIDGE * len(rows) * between + 1e-6 * np.eye(len(landmarks))
    return LanguageModel(languages, landmarks, np.linalg.solve(system, near.T @ targets).astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on at most ``SAMPLE_ROWS`` rows of ``doc_id``, ``text`` and ``lang``.

    Rows without a text or a language are left out; the rest are taken in the
    order of a hash of their key, alternating over languages. None if there are
    no rows at all.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]

    def first_rows(rows: DataFrame, by: list[str]) -> DataFrame:
        """The first ``SAMPLE_ROWS`` rows of every group, with their ``place``."""
        return top_k_per_group(rows, by, order, SAMPLE_ROWS, "place")

    # A common language is cut down part by part, so no task sorts all of it.
    parts = first_rows(rows.select("doc_id", "lang", F.spark_partition_id().alias("part")), ["lang", "part"])
    ranked = first_rows(parts.drop("part", "place"), ["lang"]).withColumn("place", F.col("place").cast("int"))
    chosen = ranked.orderBy("place", "lang").limit(SAMPLE_ROWS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            bits = np.packbits(presence(column(batch, "text").to_pylist()) > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "lang"), column(batch, "place"), pa.array([b.tobytes() for b in bits], pa.binary())],
                ["lang", "place", "bits"],
            )

    texts = rows.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = texts.select("text", "lang", "place").mapInArrow(pack, "lang string, place int, bits binary").collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (r.place, r.lang, r.bits))
    bits = np.unpackbits(np.frombuffer(b"".join(r.bits for r in sample), np.uint8).reshape(len(sample), -1), axis=1)
    features = bits.astype(np.float32)
    return fit(features / np.sqrt(np.maximum(features.sum(1, keepdims=True), 1)), [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A text that is null or has no letter gets ``und`` and a score of 0, and so
    does every text if there is no model. Only the text is looked at.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            texts = [t or "" for t in column(batch, "text").to_pylist()]
            known = np.array([model is not None and any(map(str.isalpha, t)) for t in texts])
            names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                scores = model.scores([t for t, k in zip(texts, known, strict=True) if k])
                names[known] = np.array(model.languages, object)[scores.argmax(1)]
                best[known] = scores.max(1)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
