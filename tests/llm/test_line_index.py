"""The index that near-equal lines meet in, and the comparison that settles them."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from labortide.llm import edit_distance, line_index


def distance(one, other):
    row = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        new = [i]
        for j, y in enumerate(other, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edits_are_counted_as_in_the_whole_table():
    rng = random.Random(1)
    for _ in range(1500):
        one = "".join(rng.choices("abé", k=rng.randint(0, 14)))
        other = one[:3] + rng.choice("abé") + one[rng.randint(3, 5) :] if rng.random() < 0.5 else "".join(rng.choices("abé", k=rng.randint(0, 14)))
        apart = distance(one, other)
        assert [edit_distance.within_edits(one, other, n) for n in range(15)] == [apart <= n for n in range(15)]
    assert not edit_distance.within_edits(None, "a", 3)


def test_only_runs_that_meet_another_become_rows(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcdefghijklmnop ", k=300)) for _ in range(200)]
    lines += [lines[7][:100] + "X" + lines[7][100:]]
    table = spark.createDataFrame([(i, 0, x) for i, x in enumerate(lines)], "doc_id long, line_no int, line string")
    rows = line_index.shared_runs(table, 25).collect()
    assert {r.line.doc_id for r in rows} == {7, 200}
    assert len(rows) < 100


def test_runs_take_eight_bytes_each():
    lines = ["".join(random.Random(3).choices("abcdefgh ", k=500))]
    runs, buckets = line_index.packed_runs(lines, 25)
    assert runs.nbytes == 8 * len(buckets) and len(buckets) > 20


def test_lines_with_spread_edits_meet_in_a_probe_and_copies_in_few_other_runs():
    rng = random.Random(4)
    for size in (20, 49, 50, 130, 361, 900):
        line = "".join(rng.choices("abcdefghijkl ", k=size))
        edits = max(1, size // 25)
        edited = list(line)
        for i in range(1, edits + 1):
            edited[i * size // (edits + 1)] = "X"
        runs, buckets = line_index.packed_runs([line, "".join(edited)], 25)
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        blocks = np.split(runs, first[1:])
        assert any(len(line_index.meeting(block, 25)) for block in blocks)
        columns = line_index.thinned(runs, first)
        packed = {name: [x.tobytes() for x in np.split(values, first[1:])] for name, values in columns.items()}
        assert (line_index.restored(packed) == runs).all()
    runs, buckets = line_index.packed_runs([line, line], 25)
    met = sum(len(line_index.meeting(runs[buckets == b], 25)) for b in np.unique(buckets))
    assert 0 < met < 0.75 * len(runs)


def test_lines_that_share_many_runs_are_paired_about_once(spark):
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefghijklmnop ", k=600))
    lines = []
    for _ in range(40):
        edited = list(line)
        for at in rng.sample(range(600), 8):
            edited[at] = "X"
        lines.append("".join(edited))
    table = spark.createDataFrame([(i, 0, x) for i, x in enumerate(lines)], "doc_id long, line_no int, line string")
    runs = line_index.shared_runs(table, 25).select("key", F.col("line.doc_id").alias("at"), F.col("line.least").alias("least"))
    met = runs.alias("a").join(runs.alias("b"), "key").where("a.at < b.at")
    every = {(r[0], r[1]) for r in met.select("a.at", "b.at").collect()}
    chosen = met.where(line_index.first_shared(F.col("key"), F.col("a.least"), F.col("b.least"))).select("a.at", "b.at").collect()
    assert {(r[0], r[1]) for r in chosen} == every
    assert len(every) == 780 and met.count() > 5 * len(every) > 2.5 * len(chosen)
