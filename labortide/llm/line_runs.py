"""Runs of characters of which near-equal lines always share one.

A line is indexed by all of its runs below some hash, among which more lie side by side
than edits are allowed. One such set, the probes, would do to find lines that are indexed
up to a larger hash: of two near-equal lines, one has a probe that the other is indexed by.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

USUAL_CHARS = 12  # of a run, if as many fit
MOST_CHARS = 16  # of a run in long lines, which otherwise share too many by chance
PORTION = 1_000_000  # characters looked at together, which bounds the memory
KEY_BITS = 34  # of a run's hash; lines that meet are compared anyway
ODD = np.uint64(0x9E3779B97F4A7C15)


def portions(lines: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive lines with about ``PORTION`` characters together."""
    start = held = 0
    for i, line in enumerate(lines):
        held += len(line)
        if held >= PORTION:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(lines):
        yield start, len(lines)


def edits_of(sizes: np.ndarray, edit_chars: int) -> np.ndarray:
    return np.maximum(1, sizes // edit_chars)


def run_sizes(sizes: np.ndarray, edit_chars: int) -> np.ndarray:
    """Length of the runs for lines of these lengths: one more than the edits must fit side by side."""
    edits = edits_of(sizes, edit_chars)
    fitting = np.minimum(sizes // (edits + 1), edit_chars * (edits + 1) // (edits + 2))
    return np.clip(np.maximum(np.minimum(fitting, USUAL_CHARS), fitting * 3 // 4), 1, MOST_CHARS)


def mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    h = (one ^ (other * ODD + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters from every place on, put together from halves."""
    if size == 1:
        return codes.astype(np.uint64) * ODD
    left = run_hashes(codes, (size + 1) // 2)
    return mixed(left[: len(codes) - size + 1], left[size // 2 :])


def side_by_side(
    line: np.ndarray, place: np.ndarray, lines: np.ndarray, needed: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``needed`` of a line's places, sorted, hold runs that don't overlap, and which places do."""
    following = np.searchsorted(place, place + size)
    at, end = np.searchsorted(line, lines), np.searchsorted(line, lines, side="right")
    left, active = needed.copy(), np.arange(len(lines))
    probe = np.zeros(len(place), bool)
    while len(active):
        active = active[at[active] < end[active]]
        probe[at[active]] = True
        left[active] -= 1
        active = active[left[active] > 0]
        at[active] = following[at[active]]
    return left <= 0, probe


def smallest_runs(codes: np.ndarray, sizes: np.ndarray, needed: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(line, hash, place, probe) of each line's smallest hashes, with ``needed`` runs side by side if it has them."""
    hashes = run_hashes(codes, size)
    starts = np.cumsum(sizes) - sizes
    places = sizes - size + 1
    line = np.repeat(np.arange(len(sizes)), places)
    place = np.arange(len(line)) + np.repeat(starts - (np.cumsum(places) - places), places)
    key = hashes[place] >> np.uint64(64 - KEY_BITS)
    share = np.minimum(1.0, 0.9 * needed / np.maximum(1, sizes - size * (needed - 1)))
    todo, found = np.arange(len(sizes)), []
    while len(todo):
        limit = np.zeros(len(sizes))
        limit[todo] = share[todo] * 2.0**KEY_BITS
        below = key < limit[line]
        below_line, below_place, below_key = line[below], place[below], key[below]
        enough, probe = side_by_side(below_line, below_place, todo, needed[todo], size)
        done = enough | (share[todo] >= 1)
        ready = np.zeros(len(sizes), bool)
        ready[todo[done]] = True
        taken = ready[below_line]
        found.append((below_line[taken], below_key[taken], below_place[taken] - starts[below_line[taken]], probe[taken]))
        todo = todo[~done]
        share[todo] = np.minimum(1.0, share[todo] * 1.2)
        open_lines = np.zeros(len(sizes), bool)
        open_lines[todo] = True
        rest = open_lines[line]
        line, place, key = line[rest], place[rest], key[rest]
    return tuple(np.concatenate(part) for part in zip(*found))


def chosen_runs(lines: Sequence[str], edit_chars: int) -> tuple[np.ndarray, ...]:
    """(line, key, first place, last place, probe) of the runs under which lines are indexed.

    Two lines that differ by no more edits than the shorter one allows share a key that is a probe
    of one of them at least. A line near the length from which on runs are longer is indexed by runs
    of both lengths.
    """
    sizes = np.array([len(x) for x in lines], np.int64)
    edits = edits_of(sizes, edit_chars)
    most = run_sizes(sizes, edit_chars)
    least = run_sizes(np.maximum(1, sizes - edits), edit_chars)
    parts = []
    for size in range(int(least.min()), int(most.max()) + 1):
        own = np.flatnonzero((least <= size) & (size <= most))
        if not len(own):
            continue
        codes = np.frombuffer("".join([lines[i] for i in own]).encode("utf-32-le", "surrogatepass"), np.uint32)
        line, key, place, probe = smallest_runs(codes, sizes[own], edits[own] + 1, size)
        order = np.lexsort((place, key, line))
        line, key, place, probe = line[order], key[order], place[order], probe[order]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(line)) - 1
        parts.append(
            (
                own[line[first]],
                key[first].astype(np.int64),
                place[first].astype(np.int32),
                place[last].astype(np.int32),
                np.logical_or.reduceat(probe, first),
            )
        )
    return tuple(np.concatenate(part) for part in zip(*parts))
