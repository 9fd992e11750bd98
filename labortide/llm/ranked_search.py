"""Exact ranked search: the documents that score highest for each item of a query set.

A document is a sparse vector with one coordinate for each term that any item
asks for, so a score is an inner product. Each task arranges its documents in
ball trees: every node has a centroid and a radius that holds all vectors below
it. An item can't score higher in a node than its product with the centroid plus
its length times the radius. Nodes are visited best first, and the search ends
where no bound reaches the item's current best documents. Bounds are rounded up;
the scores themselves are sums of integers.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from labortide.llm.words import column, letter_words, small_batches, text_bytes
from labortide.operators.ranking import top_k_per_group
from labortide.sources.storage import work_dir

TREE_DOCS = 8192
LEAF_DOCS = 64
TERMS_TOGETHER = 20_000  # terms of the items that are searched for in one pass over the documents
LETTER_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLACK = 1e-9  # relative room for rounding in a bound


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct terms, for every item that has any."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    terms = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LETTER_WORD), F.lit(0))
    return items.select("item_id", F.explode(terms).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items in blocks of a bounded number of terms."""
    block, size = [], 0
    for item in item_terms(items).toLocalIterator():
        if block and size + len(item.terms) > TERMS_TOGETHER:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.terms)
    if block:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms with repeats, and the documents that hold each numbered term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found, terms = Counter(), 0, 0
        for batch in batches:
            for text in text_bytes(batch, "text"):
                words = letter_words(text or b"")
                found += bool(words)
                terms += len(words)
                held.update(numbers.keys() & set(words))
        keys = [-2, -1, *(numbers[t] for t in held)]
        counts = [found, terms, *held.values()]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = {r.term: r.n for r in rows}
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(i, 0) for i in range(len(numbers))], np.int64)


class BallTree:
    """Sparse vectors in nested balls.

    ``row``, ``term`` and ``value`` are the coordinates, sorted by row; every row has some.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        self.centroids, self.radii, self.children, self.leaves = [], [], [], []
        length = np.bincount(row, value.astype(float) ** 2)
        self.add(np.arange(len(length)), row, term, value, length, n_terms)
        self.centroids, self.radii = np.array(self.centroids), np.array(self.radii)

    def add(self, docs, row, term, value, length, n_terms) -> int:
        """Add the node of the given rows and all below it; returns its number."""

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distance of each row to a point, rounded up."""
            square = point @ point
            away = length - 2 * np.bincount(row, value * point[term], len(docs)) + square
            return np.maximum(away, 0) + SLACK * (length + square)

        def vector(doc: int) -> np.ndarray:
            own = slice(*np.searchsorted(row, [doc, doc + 1]))
            return np.bincount(term[own], value[own], n_terms)

        centroid = np.bincount(term, value, n_terms) / len(docs)
        away = distances(centroid)
        node = len(self.radii)
        self.centroids.append(centroid)
        self.radii.append(math.sqrt(away.max()))
        self.children.append(())
        self.leaves.append(None)
        if len(docs) <= LEAF_DOCS:
            self.leaves[node] = docs, np.searchsorted(row, np.arange(len(docs))), term, value
            return node
        # Halves lie on the sides of two points far from each other.
        one = distances(vector(int(away.argmax())))
        other = distances(vector(int(one.argmax())))
        side = np.zeros(len(docs), bool)
        side[np.argsort(one - other, kind="stable")[: len(docs) // 2]] = True
        below = []
        for half in (side, ~side):
            mine = half[row]
            number = np.cumsum(half) - 1
            below.append(self.add(docs[half], number[row[mine]], term[mine], value[mine], length[half], n_terms))
        self.children[node] = tuple(below)
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, least) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of leaves that may hold a score of ``least()`` or more, best first."""
        bounds = self.centroids[:, terms] @ weights + self.radii * math.sqrt(weights @ weights)
        bounds = bounds * (1 + SLACK) + 1
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least():
            node = heapq.heappop(heap)[1]
            if self.leaves[node] is None:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
            else:
                docs, starts, term, value = self.leaves[node]
                yield docs, np.add.reduceat(dense[term] * value, starts)


class Best:
    """The highest scores of an item so far; equal ones by smaller id, ids that are null last."""

    def __init__(self, count: int):
        self.count = count
        self.rows: list[tuple[int, bool, object]] = []

    def least(self) -> int:
        """Lowest score that may still get in."""
        return max(1, -self.rows[-1][0]) if len(self.rows) == self.count else 1

    def add(self, ids: list, scores: np.ndarray) -> None:
        new = [(-int(s), i is None, i) for i, s in zip(ids, scores, strict=True)]
        self.rows = sorted(self.rows + new, key=lambda r: (r[0], r[1], 0 if r[1] else r[2]))[: self.count]


def search_block(docs: DataFrame, block: list[Row], count: int) -> DataFrame:
    """``item`` (its number in the block), ``doc_id`` and ``score`` of each task's best documents."""
    numbers = {t: i for i, t in enumerate(sorted({t.encode() for item in block for t in item.terms}))}
    n_docs, n_terms, held = count_terms(docs, numbers)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    wanted = [np.array(sorted(numbers[t.encode()] for t in item.terms)) for item in block]

    def coordinates(words: list[bytes]) -> dict[int, int]:
        """How strongly a document speaks for each numbered term it holds."""
        norm = 8 * (10 + 90 * len(words) * n_docs // n_terms)
        times = Counter(filter(numbers.__contains__, words))
        return {numbers[t]: 1_000_000_000 * tf // (1000 * tf + norm) for t, tf in times.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in block]
        dense = np.zeros(len(numbers), np.int64)
        id_type = None
        for batch in small_batches(batches, TREE_DOCS):
            id_type = column(batch, "doc_id").type
            vectors = [coordinates(letter_words(t or b"")) for t in text_bytes(batch, "text")]
            ids = [i for i, v in zip(column(batch, "doc_id").to_pylist(), vectors, strict=True) if v]
            vectors = [v for v in vectors if v]
            if not vectors:
                continue
            row = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
            term = np.array([t for v in vectors for t in v])
            value = np.array([x for v in vectors for x in v.values()])
            tree = BallTree(row, term, value, len(numbers))
            for terms, top in zip(wanted, best, strict=True):
                dense[terms] = weight[terms]
                for rows, scores in tree.search(terms, weight[terms].astype(float), dense, top.least):
                    good = np.flatnonzero(scores >= top.least())
                    if len(good):
                        top.add([ids[i] for i in rows[good]], scores[good])
                dense[terms] = 0
        rows = [(i, r[2], -r[0]) for i, top in enumerate(best) for r in top.rows]
        if rows:
            item, doc, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int64()), pa.array(doc, id_type), pa.array(score, pa.int64())], ["item", "doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"item long, doc_id {id_type}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``count`` best documents.

    Terms are runs of ASCII letters and digits and of other characters, in lower
    case. A term weighs more the fewer documents hold it; a document scores by how
    often it holds the item's terms, set against its own length. All documents are
    searched; only scores above 0 count, and equal ones rank by ``doc_id``, null last.
    Rows of one ``item_id`` (null is one too) are one item with the terms of all. A
    null or empty text has no terms, so such an item has no rows. Repeated documents
    each have a rank. Items are searched for in blocks, each in one pass over the
    documents after one that counts them.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ranked", uuid.uuid4().hex)
    kinds = {"item_id": items.schema["item_id"].dataType.simpleString(), "doc_id": docs.schema["doc_id"].dataType.simpleString()}
    schema = f"item_id {kinds['item_id']}, rank int, doc_id {kinds['doc_id']}, score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in item_blocks(items):
        names = spark.createDataFrame([(i, x.item_id) for i, x in enumerate(block)], f"item long, item_id {kinds['item_id']}")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        best = top_k_per_group(search_block(docs, block, count), ["item"], order, count)
        best = best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        best.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
