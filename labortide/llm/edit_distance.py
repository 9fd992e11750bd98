"""Edit distance of texts, a column of the comparison table at a time.

Neighbouring cells of the table differ by at most one, so a column fits two numbers
with a bit for every row that is one more, or one less, than the row above. Only
rows at most as far from the diagonal as edits are allowed matter.
"""

from __future__ import annotations

import numpy as np


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def shared_start(one: np.ndarray, other: np.ndarray) -> int:
    """How many characters two texts have in common from their start."""
    size = min(len(one), len(other))
    different = one[:size] != other[:size]
    return int(different.argmax()) if different.any() else size


def within_edits(one: str | None, other: str | None, edits: int) -> bool:
    """Whether two texts are at most ``edits`` insertions, deletions and substitutions apart."""
    if one is None or other is None or abs(len(one) - len(other)) > edits:
        return False
    a, b = codes(one), codes(other)
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if max(len(a), len(b)) <= edits:
        return True
    if len(a) < len(b):
        a, b = b, a
    places = {
        letter: int.from_bytes(np.packbits(a == letter, bitorder="little").tobytes(), "little") << edits
        for letter in np.unique(a).tolist()
    }
    full, lowest = (1 << 2 * edits + 1) - 1, 1 << 2 * edits
    more, less, apart = full >> edits << edits, 0, edits
    down_to = len(a) - edits  # columns until the band reaches the last row
    most = edits + len(b) - down_to  # each column after them brings the texts one closer at most
    for at, letter in enumerate(b.tolist()):
        same = places.get(letter, 0) >> at & full
        equal = ((((same & more) + more) ^ more) | same | less) & full
        rise, fall = less | (full & ~(equal | more)), equal & more
        if at < down_to:
            apart += not equal & lowest
        else:
            lowest >>= 1
            apart += bool(rise & lowest) - bool(fall & lowest)
        if apart > most:
            return False
        equal >>= 1
        more, less = fall | (full & ~(equal | rise)), equal & rise
    return apart <= edits
