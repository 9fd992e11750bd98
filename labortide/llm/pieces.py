"""SentencePiece encoding and decoding with a public BPE vocabulary.

A text is cut into marked words: each space becomes a mark, and a word is its
leading marks and what follows up to the next mark, or up to punctuation that
the vocabulary never joins to what stands before it. No piece crosses such a
border, so words can be encoded one by one and each distinct word only once.

The distinct words of a batch are sorted, which lays them out as a trie in
depth-first order, and encoded by a forward pass that keeps its state for every
prefix on the current path. The next word starts from the state of the longest
prefix it shares with the last one.

The state of a prefix is the last piece of its best segmentation. For a BPE
vocabulary that is the one segmentation in which every two neighbours would
also come out of merging their own text, so a piece extends a prefix exactly if
it agrees with that prefix's last piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.llm.words import column, list_array, number_lists, small_batches

MARK = "▁"
CACHED_WORDS = 1_000_000  # words whose ids a task remembers before it starts anew


def marked_word(pieces: list[str]) -> re.Pattern:
    """Pattern of the units of text that no piece of the vocabulary crosses."""
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    openers = {c for c in map(chr, range(128)) if not c.isalnum()}
    while joined := {b for a, b in pairs if b in openers and a != MARK and a not in openers}:
        openers -= joined
    opening = "".join(map(re.escape, sorted(openers)))
    return re.compile(f"{MARK}+[{opening}]*[^{MARK}{opening}]*|[{opening}]+[^{MARK}{opening}]*|[^{MARK}{opening}]+")


class Pieces:
    """Vocabulary of a SentencePiece BPE model and its encoder and decoder."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.bytes.append(piece.replace(MARK, " ").encode())
        self.longest = max(map(len, self.ids))
        self.codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.word = marked_word(list(self.ids))
        self.agrees: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}  # marked word: its ids as 4-byte integers

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none are left."""
        parts = list(text)
        while True:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                return parts
            i = min(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged."""
        if len(self.agrees) > CACHED_WORDS:
            self.agrees.clear()
        known = self.agrees[left, right] = self.merged(left + right) == [left, right]
        return known

    def segment_all(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Pieces of each word; ``words`` are sorted and distinct."""
        before, last = "", [""]  # last[i]: last piece of the first i characters
        ids, agrees, longest = self.ids, self.agrees.get, self.longest
        for word in words:
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    piece = word[start:end]
                    if piece not in ids and end - start > 1:
                        continue
                    if start:
                        known = agrees((last[start], piece))
                        if not (self.neighbours(last[start], piece) if known is None else known):
                            continue
                    last.append(piece)
                    break
            parts, end = [], len(word)
            while end:
                parts.append(last[end])
                end -= len(last[end])
            yield word, parts[::-1]
            before = word

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        codes = self.codes
        for word, parts in self.segment_all(sorted(words - self.words.keys())):
            for part in parts:
                if part not in codes:  # a character outside the vocabulary
                    codes[part] = np.array([self.byte_ids[b] for b in part.encode()], np.int32).tobytes()
            self.words[word] = b"".join([codes[part] for part in parts])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a null or empty text has none."""
        split = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn({w for words in split for w in words})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, w)), np.int32) for w in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids, without the space that encoding puts first."""
        raw = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def loaded(model_file: str) -> Pieces:
    """The encoder of this Python worker, which keeps its words between tasks."""
    return Pieces(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` (array of int) of every text.

    The ids equal those of the sentencepiece library without begin and end
    pieces. A null text has null ids, an empty one an empty array. Rows are
    encoded on their own; further columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model_file)
        for batch in small_batches(batches):
            ids = list_array(pieces.encode(column(batch, "text").to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), column(batch, "missing"), ids], ["doc_id", "missing", "piece_ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").isNull().alias("missing"), "text")
    out = rows.mapInArrow(encode, f"doc_id {id_type}, missing boolean, piece_ids array<int>")
    return out.select("doc_id", F.when(~F.col("missing"), F.col("piece_ids")).alias("piece_ids"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that ``piece_ids`` stand for; null stays null.

    Encoding turns the mark character itself into a space; every other text
    comes back unchanged.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model_file)
        for batch in small_batches(batches):
            texts = pa.array([pieces.decode(ids) for ids in number_lists(batch, "piece_ids")], pa.string())
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), column(batch, "missing"), texts], ["doc_id", "missing", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    rows = encoded.select("doc_id", F.col("piece_ids").isNull().alias("missing"), "piece_ids")
    out = rows.mapInArrow(decode, f"doc_id {id_type}, missing boolean, text string")
    return out.select("doc_id", F.when(~F.col("missing"), F.col("text")).alias("text"))


def encoded_and_checked(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``exact``: whether decoding
    the ids gives the text back. All but ``doc_id`` are null for a null text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model_file)
        for batch in small_batches(batches):
            texts = column(batch, "text").to_pylist()
            ids = pieces.encode(texts)
            exact = [None if t is None else pieces.decode(x) == t for t, x in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), list_array(ids, pa.int32()), pa.array(exact, pa.bool_())], ["doc_id", "piece_ids", "exact"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {id_type}, piece_ids array<int>, exact boolean")
    known = F.col("exact").isNotNull()
    return out.select(
        "doc_id",
        F.when(known, F.size("piece_ids")).alias("n_pieces"),
        F.when(known, F.col("piece_ids")).alias("piece_ids"),
        "exact",
    )
