"""Find benchmark passages in training documents through positional indexes.

Every task indexes the documents it holds: for each benchmark term the sorted
list of positions where it stands. A benchmark window of ten words is looked up
from its rarest term (by counts over the whole corpus) to its most common one,
each list shifted by the term's place in the window and intersected with what
is left. What survives all terms is an exact match. Windows whose three rarest
terms lie close to their places without an exact match are proximity matches.

The index is split by documents, so nothing but the benchmark's own terms moves
between machines. Those are broadcast, one block of benchmark items of bounded
size at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, letter_words, list_array, small_batches, text_bytes

WINDOW = 10
SLACK = 3  # words a rare term may stand off its place in a proximity match
BLOCK_BYTES = 16 << 20  # benchmark text handled at once
BATCH_ROWS = 500
GAP = 64  # positions left free between two documents of a batch
MISSING = -1


class BenchmarkBlock:
    """Distinct windows of some benchmark items as rows of term numbers."""

    def __init__(self, items: list[tuple[str | None, bytes | None]]):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.terms.setdefault(w, len(self.terms)) for w in letter_words(text or b"")]
            for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners[tuple(words[start : start + WINDOW])].update([] if item is None else [item])
        self.windows = list(owners)
        self.items = [sorted(x) for x in owners.values()]
        self.codes = {w: np.int32(i).tobytes() for w, i in self.terms.items()}

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Term number of each word, ``MISSING`` for words of no benchmark item."""
        missing = repeat(np.int32(MISSING).tobytes())
        return np.frombuffer(b"".join(map(self.codes.get, words, missing)), np.int32)

    def order_terms(self, counts: np.ndarray) -> None:
        """Fix for each window the places of its terms, rarest first."""
        self.places = [sorted(range(len(w)), key=lambda i: (counts[w[i]], i)) for w in self.windows]
        self.rarest = np.array([w[p[0]] for w, p in zip(self.windows, self.places, strict=True)], np.int64)

    def matches(self, numbers: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], list[tuple[int, np.ndarray]]]:
        """Windows found exactly and nearby, each with its start positions."""
        order = np.flatnonzero(numbers != MISSING)
        order = order[np.argsort(numbers[order], kind="stable")]
        ends = np.searchsorted(numbers[order], np.arange(len(self.terms) + 1))
        exact, near = [], []
        for w in np.flatnonzero(np.diff(ends)[self.rarest]):
            window, places = self.windows[w], self.places[w]
            starts = close = None
            for rank, place in enumerate(places):
                term = window[place]
                postings = order[ends[term] : ends[term + 1]] - place
                if starts is None:
                    starts = close = postings
                    continue
                at = np.searchsorted(postings, starts)
                starts = starts[np.take(postings, at, mode="clip") == starts] if len(postings) else postings
                if rank < 3 and len(close):
                    low, high = (np.searchsorted(postings, close + d) for d in (-SLACK, SLACK + 1))
                    close = close[high > low]
                elif not len(starts):
                    break
            if len(starts):
                exact.append((w, starts))
            if len(places) >= 3 and len(close := np.setdiff1d(close, starts)):
                near.append((w, close))
        return exact, near


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """Benchmark items in blocks of at most ``BLOCK_BYTES`` of text, or one item."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.encode("text", "UTF-8").alias("text"))
    for row in rows.toLocalIterator():
        text = bytes(row.text) if row.text is not None else None
        if block and size + len(text or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item, text))
        size += len(text or b"")
    yield block


def term_counts(docs: DataFrame, block) -> np.ndarray:
    """How often each term of the block stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = block.value
        totals = np.zeros(len(terms.terms) + 1, np.int64)
        for batch in batches:
            for text in text_bytes(batch, "text"):
                totals += np.bincount(terms.numbers(letter_words(text or b"")) + 1, minlength=len(totals))
        found = np.flatnonzero(totals[1:])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[1:][found])], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(block.value.terms), np.int64)
    for row in rows.collect():
        counts[row.term] = row.n
    return counts


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document.

    Columns: ``doc_id``; ``n_words``; ``hits``, the sorted positions of words
    inside an exact match; ``items``, the items with an exact match; and
    ``near_items``, those with a proximity match. An item of fewer than ten
    words is one window; a null or empty text has no words. Items without an
    ``item_id`` still hit words. One row per row of ``docs``: with more than one
    block of benchmark items, rows that share a ``doc_id`` are merged.
    """
    found = None
    for items in item_blocks(benchmark):
        part = _find_block(docs, items)
        found = part if found is None else found.unionByName(part)
        single = found is part
    if single:
        return found
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged)


def _find_block(docs: DataFrame, items: list[tuple[str | None, bytes | None]]) -> DataFrame:
    context = docs.sparkSession.sparkContext
    block = BenchmarkBlock(items)
    block.order_terms(term_counts(docs, context.broadcast(block)))
    shared = context.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in small_batches(batches, BATCH_ROWS):
            parts = [block.numbers(letter_words(t or b"")) for t in text_bytes(batch, "text")]
            sizes = np.array([len(p) for p in parts], np.int64)
            begins = np.concatenate([[0], np.cumsum(sizes + GAP)[:-1]])
            gap = np.full(GAP, MISSING, np.int32)
            exact, near = block.matches(np.concatenate([x for p in parts for x in (p, gap)]))
            hit = np.zeros(int(begins[-1] + sizes[-1]) + GAP + 1, np.int32)
            lists = {"items": [set() for _ in parts], "near_items": [set() for _ in parts]}
            for name, matches in (("items", exact), ("near_items", near)):
                for window, starts in matches:
                    if name == "items":
                        hit[starts] += 1
                        hit[starts + len(block.windows[window])] -= 1
                    for doc in np.unique(np.searchsorted(begins, starts, "right") - 1):
                        lists[name][max(doc, 0)].update(block.items[window])
            covered = np.cumsum(hit) > 0
            hits = [np.flatnonzero(covered[b : b + n]) for b, n in zip(begins, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array(sizes),
                    list_array(hits, pa.int32()),
                    *[pa.array([sorted(x) for x in v], pa.list_(pa.string())) for v in lists.values()],
                ],
                ["doc_id", "n_words", "hits", *lists],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, hits array<int>, items array<string>, near_items array<string>"
    )
