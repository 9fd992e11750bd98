"""Find and collapse runs: passages that repeat the same few words over and over.

Periods are searched one octave at a time, in tiles whose length grows with the
octave, so that a tile always holds several periods and a text of any length is
cut into work of bounded size. Tiles overlap. Each is solved alone, for all texts
of a batch at once: a run must repeat the block behind some tile boundary, and the
Z-values of that boundary, forwards and backwards, tell how far it goes on. The
pieces of a run found in different tiles are brought together by document and
period and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labortide.llm.words import FACTOR, column, mixed, small_batches, text_bytes, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4  # a run's length, in periods; tiles overlap by enough for 4 or more
TILE_WORDS = 1 << 15  # core of a tile, for octaves that don't need a longer one
SOLVED_TOGETHER = 1 << 18  # words of tiles solved in one go

RUNS = "array<struct<start:long,length:long,period:long>>"


@lru_cache(maxsize=2)
def least_factors(count: int) -> np.ndarray:
    """Smallest prime factor of each number below ``count``."""
    out = np.arange(count)
    for n in range(2, int(count**0.5) + 1):
        if out[n] == n:
            rest = out[n * n :: n]
            rest[rest == np.arange(n * n, count, n)] = n
    return out


class Blocks:
    """Hashes of all blocks of 1, 2, 4, ... words, which tell how long two places agree."""

    def __init__(self, words: np.ndarray, octave: int):
        self.size = len(words)
        self.levels = [words]
        for level in range(octave):
            last, half = self.levels[-1], 1 << level
            self.levels.append(mixed(last[:-half] * FACTOR + last[half:]))

    def agree(self, level: int, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether blocks of ``2 ** level`` words at ``at`` come again ``shift`` words later."""
        hashes = self.levels[level]
        inside = (at >= 0) & (at + shift < len(hashes))
        at = np.where(inside, at, 0)
        return inside & (hashes[at] == hashes[np.where(inside, at + shift, 0)])

    def z_forward(self, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """End of the agreement that starts at ``at``, if it is shorter than the longest block."""
        for level in reversed(range(len(self.levels) - 1)):
            at = at + (self.agree(level, at, shift).astype(np.int64) << level)
        return at

    def z_backward(self, at: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Start of the agreement that ends before ``at``, likewise."""
        for level in reversed(range(len(self.levels) - 1)):
            at = at - (self.agree(level, at - (1 << level), shift).astype(np.int64) << level)
        return at

    def primitive(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words at ``at`` are no repetition of fewer words."""
        factors = least_factors(2 << (len(self.levels) - 1))
        out, rest = np.ones(len(at), bool), size.copy()
        while (rest > 1).any():
            prime = factors[rest]
            part = size // np.maximum(prime, 1)
            length = size - part
            for level in range(len(self.levels)):
                fits = (rest > 1) & (length >> level == 1)
                if fits.any():
                    a, p, last = at[fits], part[fits], (at + length)[fits] - (1 << level)
                    out[fits] &= ~(self.agree(level, a, p) & self.agree(level, last, p))
            rest = np.where(rest > 1, rest // np.maximum(prime, 1), rest)
        return out


def solve(words: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, stop) of all stretches of ``words`` that come again a period later.

    Periods are those of the octave, from ``2 ** octave`` to just below its double.
    Finds each stretch of at least twice the smallest of them, unless its period is
    a multiple of a smaller one.
    """
    size = 1 << octave
    blocks = Blocks(words, octave)
    hashes = blocks.levels[-1]
    count = max(0, -(-len(hashes) // size) - 1)
    # A stretch of that length holds a whole block between two boundaries.
    later = np.zeros(count * size, np.uint64)
    later[: max(0, len(hashes) - size)] = hashes[size:]
    boundary, more = np.nonzero(later.reshape(count, size) == hashes[: count * size : size, None])
    order = np.lexsort((boundary, more))
    boundary, period = boundary[order], more[order] + size
    apart = np.ones(len(order) + 1, bool)
    apart[1:-1] = (np.diff(period) != 0) | (np.diff(boundary) != 1)
    first, last = apart[:-1], apart[1:]
    period = period[first]
    start = blocks.z_backward(boundary[first] * size, period)
    stop = blocks.z_forward((boundary[last] + 1) * size, period)
    long = stop - start >= 2 * size
    period, start, stop = period[long], start[long], stop[long]
    own = blocks.primitive(start, period)
    return period[own], start[own], stop[own]


def tiles(texts: list[np.ndarray], octave: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(text, first word, words) of the overlapping tiles of every text that is long enough."""
    size = 1 << octave
    core = max(TILE_WORDS, 8 * size)
    for i, words in enumerate(texts):
        if len(words) >= max(LEAST_WORDS, LEAST_PERIODS * size):
            for at in range(0, len(words), core):
                first = max(0, at - 2 * size)
                yield i, first, words[first : at + core + 4 * size]


def groups(parts: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Tiles that are solved together."""
    held, size = [], 0
    for part in parts:
        if held and size + len(part[2]) > SOLVED_TOGETHER:
            yield held
            held, size = [], 0
        held.append(part)
        size += len(part[2])
    if held:
        yield held


def pieces_of_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows of (text, period, start, stop) found in the tiles of all texts."""
    found = [np.empty((0, 4), np.int64)]
    octave, longest = 0, max(map(len, texts), default=0)
    while LEAST_PERIODS << octave <= longest:
        for group in groups(tiles(texts, octave)):
            # A hash of its own behind each tile keeps repeats from crossing its end.
            ends = mixed(np.arange(1, len(group) + 1, dtype=np.uint64) * FACTOR)
            words = np.concatenate([x for tile, end in zip(group, ends, strict=True) for x in (tile[2], [end])])
            period, start, stop = solve(words, octave)
            begins = np.cumsum([0, *(len(tile[2]) + 1 for tile in group)])
            tile = np.searchsorted(begins, start, "right") - 1
            text, offset, whole = np.array([(i, first, first == 0 and len(w) == len(texts[i])) for i, first, w in group])[tile].T
            shift = offset - begins[tile]
            length = stop - start + period
            kept = ~whole.astype(bool) | (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
            found.append(np.stack([text, period, start + shift, stop + shift], 1)[kept])
        octave += 1
    return np.concatenate(found)


def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = [word_hashes((text or b"").split()) for text in text_bytes(batch, "text")]
        found = pieces_of_runs(words)
        keys = [column(batch, name).take(pa.array(found[:, 0])) for name in ("a", "b")]
        yield pa.RecordBatch.from_arrays(
            [*keys, *(pa.array(found[:, i]) for i in (1, 2, 3))], ["a", "b", "period", "start", "stop"]
        )


def drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words of each text that no run repeats."""
    for batch in small_batches(batches):
        texts = []
        for text, runs in zip(text_bytes(batch, "text"), column(batch, "runs").to_pylist(), strict=True):
            words = (text or b"").split()
            if runs:
                depth = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    depth[run["start"] + run["period"]] += 1
                    depth[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), column(batch, "runs"), pa.array(texts, pa.string())], ["doc_id", "runs", "kept_text"]
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every text and its ``kept_text`` without their repeats.

    A run is a stretch of words in which every word equals the one a period
    later, of at least 6 words and 4 periods, that no neighbour extends; its period
    is the smallest possible. ``runs`` holds ``start`` (words from 0), ``length`` and
    ``period``, by start, then period. ``kept_text`` keeps each run's first period and
    joins all words left by one space. Words end at ASCII white space. A null or
    empty text has no runs and an empty ``kept_text``. Every row is judged on its own,
    repeated ones and those without ``doc_id`` too; further columns are left out.
    """
    # A row is known by two hashes of its id and text; equal rows have equal runs.
    rows = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b")
    )
    pieces = rows.select("a", "b", "text").mapInArrow(find_pieces, "a long, b long, period long, start long, stop long")
    before = Window.partitionBy("a", "b", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parted = pieces.withColumn("parted", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    stitched = (
        parted.withColumn("run", F.sum("parted").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("a", "b", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    )
    by_place = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs = stitched.groupBy("a", "b").agg(
        F.transform(by_place, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs")
    )
    found = rows.join(runs, ["a", "b"], "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(drop_repeats, f"doc_id {id_type}, runs {RUNS}, kept_text string")
