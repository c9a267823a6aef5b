"""Pack whole numbers into 64-bit words.

The top four bits of a word, its selector, say how many numbers the other 60
bits hold and how wide each is.  Words are aligned, so all words with the same
selector are unpacked by one array operation.  A number over 60 bits takes two
words: one with its low 60 bits and an escape with the four bits above them.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word and bits for each, by selector.  Selector 0 is the escape.
LAYOUTS = (
    *((0, 4), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6)),
    *((8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)),
)
COUNTS = np.array([count for count, _ in LAYOUTS])
SINGLE = len(LAYOUTS) - 1


def _lanes(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a word's numbers stand in the input, and by how much each is shifted."""
    count, bits = LAYOUTS[selector]
    place = np.arange(count)
    return place, (place * bits).astype(np.uint64)


def pack(values: np.ndarray) -> np.ndarray:
    """``values`` (unsigned, 64 bits) as words; each word takes as many as fit."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    values = values.astype(np.uint64)
    here = np.arange(n)
    best = np.full(n, SINGLE)  # the selector of a word that would start at each value
    for selector in range(SINGLE - 1, 0, -1):
        count, bits = LAYOUTS[selector]
        too_wide = np.where(values >> np.uint64(bits) != 0, here, n)
        room = np.minimum.accumulate(too_wide[::-1])[::-1] - here
        best[room >= np.minimum(count, n - here)] = selector
    steps = COUNTS[best].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts)
    chosen = best[first]
    padded = np.append(values, np.zeros(int(COUNTS.max()), np.uint64))
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen).tolist():
        own = np.flatnonzero(chosen == selector)
        place, shifts = _lanes(selector)
        numbers = padded[first[own, None] + place] << shifts
        if selector == SINGLE:
            numbers &= np.uint64((1 << 60) - 1)
        words[own] |= np.bitwise_or.reduce(numbers, axis=1)
    high = values[first] >> np.uint64(60)
    large = np.flatnonzero((chosen == SINGLE) & (high != 0))
    return np.insert(words, large + 1, high[large])


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` put into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors).tolist():
        own = np.flatnonzero(selectors == selector)
        count, bits = LAYOUTS[selector]
        if selector:
            place, shifts = _lanes(selector)
            out[(ends[own] - count)[:, None] + place] = (words[own, None] >> shifts) & np.uint64((1 << bits) - 1)
    escapes = np.flatnonzero(selectors == 0)
    out[ends[escapes] - 1] |= words[escapes] << np.uint64(60)
    return out[:n]
