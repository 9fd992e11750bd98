"""Words and word hashes of texts inside Python tasks.

Words are cut on UTF-8 bytes, where Python's own splitting gives exactly the
ASCII white-space words; everything after hashing them is numpy arithmetic on
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)

# ASCII letters and digits stay (letters lower-cased), other ASCII becomes a
# space, bytes of non-ASCII characters stay.
LETTER_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and non-ASCII characters."""
    return text.translate(LETTER_WORD_BYTES).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(29))) * MIXER
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by start position."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for shift in range(1, size):
        out *= FACTOR
        out += words[shift : shift + count]
    return mixed(out)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def text_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column(batch, name).cast(pa.binary()).to_pylist()


def number_lists(batch: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
    """An array column as numpy slices; null is an empty one."""
    lists = column(batch, name)
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Numpy arrays as one Arrow array column."""
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
