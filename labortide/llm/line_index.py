"""Lines that share a run of characters at about the same place.

The index has a run for every few characters of the corpus, nearly all of which
stand in one line only. So runs travel packed, about six bytes each, and become rows
only if they meet another one and one of the two is a probe (see ``line_runs``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.llm import line_runs

LEAST_CHARS = 20  # of an indexed line
BUCKETS = 1024  # parts of the index that are searched on their own
LETTER_CLASSES = 16
NEXT_RUNS = 8  # of the same key that a run is compared with one by one
PLACES = 125  # cells that the places of a line are told apart by
ANY_PLACE = 127
PROBE = 128  # added to the place of a run that is a probe
LEAST_KEYS = 3  # of a line that tell under which key a pair of lines is formed
RUN = np.dtype([("key", "<u4"), ("line", "<u2"), ("size", "u1"), ("place", "u1")])
THINNED = ("keys", "near", "far", "sizes", "spots")  # columns that packed runs travel in


def most_change(edit_chars: int) -> float:
    """Edits that near-equal lines are apart at most, as a share of their length."""
    return max(1 / LEAST_CHARS, 1 / edit_chars)


def packed_runs(lines: list[str], edit_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of some lines with their buckets, in the order of these and of the lines.

    Lengths are told apart in steps that near-equal lines are at most one apart,
    places as shares of the length.
    """
    line, key, low, high, probe = line_runs.chosen_runs(lines, edit_chars)
    sizes = np.array([len(x) for x in lines])
    runs = np.empty(len(line), RUN)
    runs["key"], runs["line"] = key // BUCKETS, line
    steps = np.log(sizes) / np.log1p(most_change(edit_chars))
    runs["size"] = np.minimum(steps, 255)[line]
    runs["place"] = np.where(low == high, low * PLACES // sizes[line], ANY_PLACE) + probe * PROBE
    bucket = (key % BUCKETS).astype(np.int16)
    order = np.lexsort((line, bucket))
    return runs[order], bucket[order]


def thinned(runs: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Bytes of runs in columns that compress well; ``first`` has the places where buckets start.

    Lines and sizes are told by their steps, as both rise within a bucket if lines are sorted by length.
    """
    steps = {}
    for name in ("line", "size"):
        steps[name] = np.diff(runs[name], prepend=runs[name].dtype.type(0))
        steps[name][first] = runs[name][first]
    line = steps["line"]
    return {
        "keys": np.ascontiguousarray(runs["key"]).view(np.uint8).reshape(-1, 4)[:, :3],
        "near": line.astype(np.uint8),
        "far": (line >> 8).astype(np.uint8),
        "sizes": steps["size"],
        "spots": runs["place"],
    }


def restored(blocks: dict[str, list[bytes]]) -> np.ndarray:
    """The runs that ``thinned`` took apart, one block after the other."""
    sizes = np.array([len(b) for b in blocks["spots"]], np.int64)
    column = {name: np.frombuffer(b"".join(parts), np.uint8) for name, parts in blocks.items()}
    runs = np.zeros(sizes.sum(), RUN)
    key = np.zeros((len(runs), 4), np.uint8)
    key[:, :3] = column["keys"].reshape(-1, 3)
    runs["key"], runs["place"] = key.view("<u4")[:, 0], column["spots"]
    before = np.repeat(np.cumsum(sizes) - sizes, sizes)
    for name, steps in (("line", column["near"] + column["far"].astype(np.int64) * 256), ("size", column["sizes"])):
        total = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
        runs[name] = total[1:] - total[before]
    return runs


def letter_counts(lines: list[str]) -> np.ndarray:
    """How many characters of each class every line has, up to 255, as bytes of two numbers.

    An edit changes at most one count up and one down.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    line = np.repeat(np.arange(len(lines)) * LETTER_CLASSES, [len(x) for x in lines])
    counts = np.bincount(line + codes % LETTER_CLASSES, minlength=len(lines) * LETTER_CLASSES)
    return np.minimum(counts, 255).astype(np.uint8).view("<i8").reshape(-1, 2)


def can_be_near(one: Column, other: Column, edits: Column) -> Column:
    """Whether lines may be at most ``edits`` apart, by their lengths and letters."""

    def count(line: Column, at: int) -> Column:
        return F.shiftright(line[f"letters_{at // 8}"], at % 8 * 8).bitwiseAND(F.lit(255))

    apart = F.abs(one["size"] - other["size"])
    changed = sum((F.abs(count(one, at) - count(other, at)) for at in range(LETTER_CLASSES)), apart)
    return (apart <= edits) & (changed <= 2 * edits)


def first_shared(key: Column, one: Column, other: Column) -> Column:
    """Whether no smaller key than this is among the least ones of both lines.

    Lines that share many keys are so paired under one or few of them, and under one at least.
    """
    earliest = F.array_min(F.array_intersect(one, other))
    return earliest.isNull() | (key <= earliest)


def neighbours(values: np.ndarray, most: int) -> np.ndarray:
    """Whether each of the sorted values has another one at most so far away."""
    found = np.zeros(len(values), bool)
    near = np.diff(values) <= most
    found[:-1] = near
    found[1:] |= near
    return found


def meeting(runs: np.ndarray, edit_chars: int) -> np.ndarray:
    """Places of those runs of a bucket that may stand in near-equal lines, by their lengths and places.

    A run is compared with the next few of its key; with more of them, it stays if one is of its length.
    Runs whose key is no line's probe are left out.
    """
    # Keys are set apart by more than lengths differ.
    order = runs["key"].astype(np.int64) * 512 + runs["size"]
    by_size = np.argsort(order)
    by_size = by_size[neighbours(order[by_size], 1)]
    if len(by_size):
        new_key = np.diff(runs["key"][by_size].astype(np.int64), prepend=-1) != 0
        probed = np.logical_or.reduceat(runs["place"][by_size] >= PROBE, np.flatnonzero(new_key))
        by_size = by_size[probed[np.cumsum(new_key) - 1]]
    order, probe = order[by_size], runs["place"][by_size] >= PROBE
    place = (runs["place"][by_size] % PROBE).astype(np.int16)
    most = int(np.ceil(PLACES * most_change(edit_chars))) + 1
    found = np.zeros(len(order), bool)
    for step in range(1, NEXT_RUNS + 1):
        one, other = place[:-step], place[step:]
        close = (np.abs(one - other) <= most) | (one == ANY_PLACE) | (other == ANY_PLACE)
        close &= (order[step:] - order[:-step] <= 1) & (probe[:-step] | probe[step:])
        found[:-step] |= close
        found[step:] |= close
    many = np.flatnonzero(order[NEXT_RUNS:] - order[:-NEXT_RUNS] <= 1)
    for step in range(NEXT_RUNS + 1):
        found[many + step] = True
    return by_size[found]


def shared_runs(lines: DataFrame, edit_chars: int) -> DataFrame:
    """A row for every run that a line may share with a near-equal one.

    Takes ``doc_id``, ``line_no`` and ``line`` of at least ``LEAST_CHARS`` characters. Returns
    ``key`` and ``line``: its ``doc_id`` and ``line_no`` with what ``can_be_near`` compares and
    its ``LEAST_KEYS`` smallest keys as ``least``.
    """
    place = f"struct<doc_id:{lines.schema['doc_id'].dataType.simpleString()},line_no:int,size:int,letters_0:long,letters_1:long>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["line"].to_pylist()
            for start, stop in line_runs.portions(texts):
                by_length = sorted(range(start, stop), key=lambda i: len(texts[i]))
                own = [texts[i] for i in by_length]
                runs, bucket = packed_runs(own, edit_chars)
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                packed = []
                for values in thinned(runs, first).values():
                    ends = (np.append(first, len(runs)) * (values.size // len(runs))).astype(np.int32)
                    data = pa.py_buffer(np.ascontiguousarray(values))
                    packed.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), data]))
                letters = letter_counts(own)
                places = pa.StructArray.from_arrays(
                    [
                        *batch.select(["doc_id", "line_no"]).take(pa.array(by_length)).columns,
                        pa.array([len(x) for x in own], pa.int32()),
                        pa.array(letters[:, 0]),
                        pa.array(letters[:, 1]),
                    ],
                    ["doc_id", "line_no", "size", "letters_0", "letters_1"],
                )
                lists = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), places)
                names = ["bucket", "part", *THINNED, "places"]
                parts = pa.array(np.full(len(first), part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[first], pa.int32()), parts, *packed, pa.nulls(len(first), lists.type)], names
                )
                nothing = [pa.nulls(1, pa.binary())] * len(THINNED)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part % BUCKETS], pa.int32()), pa.array([part]), *nothing, lists], names
                )
                part += 1

    def search(bucket: pa.Table) -> pa.Table:
        packed = bucket.filter(pa.compute.is_valid(bucket["spots"]))
        blocks = {name: packed[name].to_pylist() for name in THINNED}
        runs = restored(blocks)
        part = np.repeat(packed["part"].to_numpy(), [len(b) for b in blocks["spots"]])
        found = meeting(runs, edit_chars)
        keys = runs["key"][found].astype(np.int64) * BUCKETS + bucket["bucket"][0].as_py()
        places = bucket.filter(pa.compute.is_valid(bucket["places"])).select(["part", "places"])
        return pa.concat_tables(
            [
                pa.table({"part": part[found], "line": runs["line"][found].astype(np.int32), "key": keys}),
                places,
            ],
            promote_options="default",
        )

    index = lines.select("doc_id", "line_no", "line").mapInArrow(
        pack, f"bucket int, part long, {', '.join(f'{name} binary' for name in THINNED)}, places array<{place}>"
    )
    found = index.groupBy("bucket").applyInArrow(search, f"part long, line int, key long, places array<{place}>")
    # The places of a part's lines come as one row, its runs as others.
    by_part = found.groupBy("part").agg(
        F.first("places", ignorenulls=True).alias("places"),
        F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "line"))).alias("runs"),
    )
    runs = by_part.select(
        "part", F.inline(F.transform("runs", lambda r: F.struct(r.line.alias("line"), r.key.alias("key"), F.get("places", r.line).alias("place"))))
    )
    # Lines of a part are together already, so this takes no shuffle.
    by_line = runs.groupBy("part", "line").agg(F.first("place").alias("place"), F.sort_array(F.collect_list("key")).alias("keys"))
    line = F.col("place").withField("least", F.slice("keys", 1, LEAST_KEYS))
    return by_line.select(F.explode("keys").alias("key"), line.alias("line"))
