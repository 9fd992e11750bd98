"""BPE encoding and decoding by way of a table of distinct words.

Texts are cut into units that no token crosses: runs of letters, single digits
and runs of punctuation. A corpus repeats them a lot, so the distinct ones are
counted, and each of the frequent ones is encoded once. Their table is small
enough for every task, which puts the ids at every place where a unit stands.
A unit too rare for the table is encoded once by each task that meets it, which
costs less than moving its places through the cluster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, list_array, number_lists, small_batches

FREQUENT = 200_000  # units whose ids every task holds, about 10 MB
ENCODED_TOGETHER = 10_000  # units given to the tokenizer at once
REMEMBERED = 300_000  # rare units whose ids a task keeps before it starts anew

# A token ends between these units: letters before anything ASCII, a digit, and
# punctuation before a letter, digit or space. Apostrophes start a unit, as some
# endings ('s, 'll) are tokens. What touches other characters stays whole.
UNITS = (
    r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])"
    r"|[0-9](?![^\x00-\x7F])"
    r"|[\x00-\x08\x0E-\x1F!-&(-/:-@\[-`{-\x7F]++(?![^\x00-\x7F]|')"
    r"|[^\x20\x09-\x0D]+"
)


def loaded(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def units(text: Column, special: list[str]) -> Column:
    """The units of a text; a special token's string is one of its own."""
    pattern = UNITS
    if special:
        names = "|".join(re.sub(r"([^A-Za-z0-9])", r"\\\1", s) for s in sorted(special, key=len, reverse=True))
        held = F.lit(False)
        for s in special:
            held = held | text.contains(s)
        text = F.when(held, F.regexp_replace(text, f"({names})", " $1 ")).otherwise(text)
        pattern = f"(?:{names})|{UNITS}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


class UnitEncoder:
    """Ids of units, each distinct one looked up or encoded once a batch."""

    def __init__(self, tokenizer_file: str, known: dict[str, bytes]):
        self.tokenizer = loaded(tokenizer_file)
        self.known = known
        self.rare: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        """Encode units that are in neither table."""
        for start in range(0, len(new), ENCODED_TOGETHER):
            part = new[start : start + ENCODED_TOGETHER]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.rare.update((unit, np.array(x.ids, np.int32).tobytes()) for unit, x in zip(part, found, strict=True))

    def distinct_ids(self, units: list[str]) -> list[bytes]:
        """Ids of distinct units, as the bytes of 4-byte integers."""
        if len(self.rare) > REMEMBERED:
            self.rare.clear()
        self.learn([unit for unit in units if unit not in self.known and unit not in self.rare])
        return [self.known.get(unit) or self.rare.get(unit, b"") for unit in units]

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Ids of each text, given as its units."""
        places = texts.flatten().dictionary_encode()
        ids = self.distinct_ids(places.dictionary.to_pylist())
        sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
        starts = np.cumsum(sizes) - sizes
        at = places.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        taken = np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])
        offsets = texts.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)[taken])
        )


def counted_units(rows: DataFrame) -> DataFrame:
    """``unit`` and ``n``, how often it stands in ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(column(batch, "units").flatten())
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["unit", "n"])

    return rows.select("units").mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def frequent_units(rows: DataFrame, tokenizer_file: str, count: int) -> dict[str, bytes]:
    """The ``count`` units that stand most often in ``rows``, each encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer_file, {})
        for batch in small_batches(batches, ENCODED_TOGETHER):
            ids = encoder.distinct_ids(column(batch, "unit").to_pylist())
            yield pa.RecordBatch.from_arrays([column(batch, "unit"), pa.array(ids, pa.binary())], ["unit", "ids"])

    top = counted_units(rows).orderBy(F.desc("n"), "unit").limit(count).select("unit").repartition("unit")
    table = top.mapInArrow(encode, "unit string, ids binary").toArrow()
    return dict(zip(*(c.to_pylist() for c in table.columns), strict=True))


def encode_words(docs: DataFrame, tokenizer_file: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id`` and ``piece_ids`` (array of int) of every text.

    ``tokenizer_file`` is a BPE file of the tokenizers library, readable on every
    executor, whose tokens end at white space and between letters, digits and
    punctuation. The ids equal those of the library without begin and end tokens,
    truncation and padding; a special token's string inside a text counts as that
    token. A null or empty text has no ids. Every row is encoded, repeated ones
    and those without ``doc_id`` too; further columns are left out. ``frequent``,
    the size of the shared table, changes the time taken, not the result.
    """
    special = [t.content for t in loaded(tokenizer_file).get_added_tokens_decoder().values()]
    rows = docs.select("doc_id", units(F.coalesce("text", F.lit("")), special).alias("units"))
    known = docs.sparkSession.sparkContext.broadcast(frequent_units(rows, tokenizer_file, frequent))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer_file, known.value)
        for batch in small_batches(batches):
            ids = encoder.encode(column(batch, "units"))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), ids], ["doc_id", "piece_ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, piece_ids array<int>")


def with_decoded(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``decoded``: their text, as the library decodes it.

    Each id is looked up in the table of pieces. A file without a decoder of its
    own gives the pieces' names, joined by a space; others are rejected. Ids beyond
    the vocabulary are left out; null counts as no ids.
    """
    tokenizer = loaded(tokenizer_file)
    if tokenizer.decoder is not None:
        raise ValueError(f"{tokenizer_file} decodes by rules of its own, not piece by piece")
    names = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 100):
            ids = list_array([x[(x >= 0) & (x < len(names))] for x in number_lists(batch, "piece_ids")], pa.int32())
            pieces = pa.ListArray.from_arrays(ids.offsets, names.take(ids.values))
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), column(batch, "piece_ids"), pc.binary_join(pieces, " ")],
                ["doc_id", "piece_ids", "decoded"],
            )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    ids = F.coalesce("piece_ids", F.array().cast("array<int>")).alias("piece_ids")
    return encoded.select("doc_id", ids).mapInArrow(decode, f"doc_id {id_type}, piece_ids array<int>, decoded string")
