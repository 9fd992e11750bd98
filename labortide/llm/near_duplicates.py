"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document's set is its distinct runs of a few consecutive words. MinHash
samples of the sets put similar documents into common buckets (bands). The
smallest hashes of each set, its bottom MinHash samples, are folded into an odd
sketch: a bitmap in which every sample flips one bit, so that two sketches
differ in few bits exactly if most samples agree. That estimate is precise for
high similarities and sorts out candidates before texts are compared. What
remains is confirmed on the full sets.

Documents with equal sets are one class and take part once. Within a bucket
every class is first compared with the bucket's hub only, the one that meets
most others; classes that end up in other components are then compared with the
rest of the bucket. Pairs inside one component are never formed, as they can't
change it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.llm.components import connected_components
from labortide.llm.words import column, list_array, mixed, small_batches, text_bytes, window_hashes, word_hashes
from labortide.sources.storage import shared_dir

BANDS, BAND_ROWS = 24, 4  # at a similarity of 0.8, 3 pairs in a million share no band
SAMPLES = BANDS * BAND_ROWS
SKETCH_SAMPLES = 512  # smaller sets are sampled whole
SKETCH_BITS = 1024
MARGIN = 0.12  # four standard errors of the estimate for larger sets
CHUNK = 4096  # set members sampled at once
FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word runs of a lower-cased text."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def min_samples(members: np.ndarray) -> np.ndarray:
    """The smallest member under each of the sampling permutations."""
    best = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for start in range(0, len(members), CHUNK):
        np.minimum(best, (members[start : start + CHUNK, None] * FACTORS).min(0), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per band and row of ``samples``."""
    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(samples), 1), np.uint64)
    for part in np.moveaxis(samples.reshape(-1, BANDS, BAND_ROWS), 2, 0):
        keys = mixed(keys ^ part)
    return keys.view(np.int64)


def odd_sketch(members: np.ndarray) -> np.ndarray:
    """Parity bitmap of the smallest members of a sorted set, as 64-bit integers."""
    bits = mixed(members[:SKETCH_SAMPLES] ^ FACTORS[1]) % np.uint64(SKETCH_BITS)
    flips = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def differing_bits(one: Column, other: Column) -> Column:
    """Number of bits in which two sketches differ."""
    words = [F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i))) for i in range(SKETCH_BITS // 64)]
    return sum(map(F.bit_count, words), F.lit(0))


def most_bits(size: Column, other_size: Column, percent: int) -> Column:
    """Most bits in which the sketches of two sets this similar may differ.

    No more bits differ than samples do, so the limit is strict for sets that
    are sampled whole. For larger ones it allows for the sampling error.
    """
    total, large = size + other_size, F.greatest(size, other_size)
    sampled = F.least(size, F.lit(SKETCH_SAMPLES)) + F.least(other_size, F.lit(SKETCH_SAMPLES))
    loose = percent / 100 - MARGIN
    # Both samples are complete up to where the larger set's ends.
    differing = sampled - 2 * loose / (1 + loose) * total * SKETCH_SAMPLES / large
    # Two samples that hit one bit cancel out.
    expected = SKETCH_BITS / 2 * (1 - F.exp(-2 * differing / SKETCH_BITS))
    return F.when(large <= SKETCH_SAMPLES, F.floor(total * (100 - percent) / (100 + percent))).otherwise(expected)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, set identity, band keys and odd sketch of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t or b"", size) for t in text_bytes(batch, "text")]
            samples = np.array([min_samples(s) for s in sets])
            sums = np.array([[s.sum(dtype=np.uint64), mixed(s ^ FACTORS[0]).sum(dtype=np.uint64)] for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *[pa.array(x) for x in np.ascontiguousarray(sums.T).view(np.int64)],
                    list_array(list(band_keys(samples)), pa.int64()),
                    list_array([odd_sketch(s) for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"
    )


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are at least ``percent`` similar."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    texts = ends.join(docs.select("doc_id", "text"), "doc_id").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            one, other = (
                [shingle_set(t, size) for t in text_bytes(batch, name)] for name in ("one", "other")
            )
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)]
            linked = [
                100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(shared, one, other, strict=True)
            ]
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([column(batch, "a"), column(batch, "b")], ["a", "b"]).filter(keep)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = texts.select("a", "b", F.get("texts", F.lit(0)).alias("one"), F.get("texts", F.lit(1)).alias("other"))
    return texts.mapInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts.

    Texts are lower-cased (ASCII letters) and cut at white space; a set holds
    the distinct runs of ``size`` words, or the whole sequence of a shorter text.
    Two documents are linked if their sets' Jaccard similarity is at least
    ``percent`` / 100. Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable over links. Documents without words are
    linked with nothing. Rows sharing a ``doc_id`` should not occur; exact
    repeats of a row fall into its group. A null ``doc_id`` is a group of its own.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs, size).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    sketches = classes.select("id", F.col("n_shingles").alias("size"), "sketch")
    members = classes.select("id", F.explode("bands").alias("bucket"))

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches allow the similarity."""
        one, other = (sketches.toDF(x, f"size_{x}", f"sketch_{x}") for x in "ab")
        both = pairs.join(one, "a").join(other, "b")
        bits = differing_bits(F.col("sketch_a"), F.col("sketch_b"))
        return both.where(bits <= most_bits(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")

    # Most buckets hold one class; only the others are kept for both comparisons.
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = members.join(sizes, "bucket").checkpoint()
    # The text that others were copied from meets more of them than they meet each other.
    weights = meeting.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = meeting.join(weights, "id").groupBy("bucket").agg(F.max_by("id", F.struct("weight", "id")).alias("hub"))
    to_hub = meeting.join(hubs, "bucket").where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    # A class is compared with all hubs it met, so that it can join their groups.
    tried = similar(to_hub.distinct()).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    links = confirmed(tried, docs, size, percent).checkpoint()
    roots = connected_components(links)

    # What the first comparison left apart within a bucket.
    placed = meeting.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    mixed_buckets = (
        placed.groupBy("bucket")
        .agg(F.mode("root").alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low < high")
        .select("bucket", "main")
    )
    apart = placed.join(mixed_buckets, "bucket").join(sketches, "id")
    others = apart.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "root", "size", "sketch")])
    alike = differing_bits(F.col("sketch"), F.col("other_sketch")) <= most_bits(F.col("size"), F.col("other_size"), percent)
    rest = (
        apart.where("root != main")
        .alias("one")
        .join(others.alias("two"), (F.col("one.bucket") == F.col("two.bucket")) & (F.col("root") != F.col("other_root")) & alike)
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
        .distinct()
    )
    rest = rest.join(tried, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        roots = connected_components(links.union(confirmed(rest, docs, size, percent)))

    groups = classes.join(roots, "id", "left").select(*same_set, F.coalesce("root", "id").alias("component_id"))
    return (
        signed.drop("bands", "sketch")
        .join(groups, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id").alias("component_id"))
    )
