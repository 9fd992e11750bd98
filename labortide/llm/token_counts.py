"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, small_batches

BATCH_BYTES = 1 << 20  # text given to the tokenizer at once
CACHED_BYTES = 32 << 20  # text of the pieces whose counts a task remembers
# A single space between two visible characters: the space belongs to the word
# behind it, so no token crosses the place before it.
SAFE_CUT = re.compile(r" (?<=\S )(?=\S)")


def safe_pieces(text: str) -> list[str]:
    """Cut a text at every place no token crosses."""
    first, *others = SAFE_CUT.split(text)
    return [first, *[" " + x for x in others]]


class TokenCounter:
    """Token counts of texts, as sums over their pieces.

    Pieces are mostly single words, so most of a corpus repeats. Each distinct
    piece is encoded once, and only its number of tokens is kept.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}
        self.size = 0

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces in batches of about equal bytes."""
        batch, size = [], 0
        for piece in [*pieces, None]:
            if piece is None or size >= BATCH_BYTES:
                encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.known.update(zip(batch, map(len, encoded), strict=True))
                self.size += size
                batch, size = [], 0
            if piece is not None:
                batch.append(piece)
                size += len(piece.encode())

    def count(self, texts: list[str]) -> list[int]:
        split = [safe_pieces(t) for t in texts]
        if self.size > CACHED_BYTES:
            self.known.clear()
            self.size = 0
        self.learn(sorted({p for pieces in split for p in pieces} - self.known.keys()))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in split]


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, UTF-8 bytes and number of tokens of every text.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library,
    readable on every executor. No begin, end or padding tokens are counted and
    nothing is truncated; a special token's string inside a text counts as that
    token. A null or empty text has no bytes and no tokens. Each row is counted
    on its own, so repeated rows repeat in the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        counter = TokenCounter(Tokenizer.from_file(tokenizer_file))
        for batch in small_batches(batches):
            counts = counter.count(column(batch, "text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), column(batch, "n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
