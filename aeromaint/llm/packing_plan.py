"""Which lengths share a sequence: pattern packing on a histogram of lengths.

The plan depends on how many pieces there are of each length, not on the
pieces, so it has at most a few thousand entries for any number of pieces.

1. Patterns of two or three lengths that fill a sequence are enumerated.
2. Non-negative least squares fits how often to repeat each pattern so that
   together they use up the histogram.
3. The repeats are rounded to what is there, and what is left over is packed
   longest first, each piece into the fullest sequence that still takes it.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np


# A round counts if it takes away this share of the squared error; a pattern is
# wanted if its lengths have more left than this share of the commonest length.
LEAST_GAIN = 1e-3
WANTED = 1e-6


class Run(NamedTuple):
    """Pieces of one length that go to the same offset of consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All rows of three of the ``lengths`` (the last may be 0) that sum to ``capacity``."""
    present = np.zeros(capacity + 1, dtype=bool)
    present[lengths] = True
    a = np.arange(1, capacity // 2 + 1)
    pairs = np.stack([capacity - a, a, np.zeros_like(a)], axis=1)
    c = np.arange(1, capacity // 3 + 1)
    a, b = np.meshgrid(np.arange(1, capacity), c, indexing="ij")
    longest = capacity - a - b
    right = (longest >= a) & (a >= b)
    triples = np.stack([longest[right], a[right], b[right]], axis=1)
    present[0] = True
    return np.concatenate([x[present[x].all(axis=1)] for x in (pairs, triples)])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, new_patterns: int = 250) -> np.ndarray:
    """Non-negative repeats whose use of lengths is nearest to the histogram.

    An active-set method: each round lets in the patterns that the remaining
    histogram asks for most, solves for all patterns in use, and takes out
    those with negative repeats until none is left.  A round that gains nothing is
    taken back, and fewer patterns are let in from then on.  The fit is done when
    no pattern is wanted any more, or none gains anything even alone.
    """
    repeats = np.zeros(len(patterns))
    used = np.zeros(len(patterns), dtype=bool)

    def left() -> np.ndarray:
        took = np.zeros(len(histogram))
        np.add.at(took, patterns[used], repeats[used][:, None])
        return np.where(np.arange(len(histogram)) > 0, histogram - took, 0.0)

    best, best_left = repeats.copy(), float("inf")
    while True:
        rest = left()
        error = float((rest**2).sum())
        if error < best_left * (1 - LEAST_GAIN):
            best, best_left = repeats.copy(), error
        elif new_patterns > 1:
            new_patterns //= 4
            repeats, used = best.copy(), best > 0
            rest = left()
        else:
            return best
        wanted = np.where(used, 0.0, rest[patterns].sum(axis=1))
        taken = np.zeros(len(histogram), dtype=bool)
        let_in = 0
        for p in np.argsort(-wanted)[: 20 * new_patterns]:
            if wanted[p] <= WANTED * histogram.max() or let_in >= new_patterns:
                break
            lengths = patterns[p][patterns[p] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                used[p] = True
                let_in += 1
        if not let_in:
            return best
        while used.any():
            now = np.flatnonzero(used)
            uses = np.zeros((len(histogram), len(now)))
            np.add.at(uses, (patterns[now], np.arange(len(now))[:, None]), 1.0)
            uses[0] = 0
            gram = uses.T @ uses + 1e-6 * np.eye(len(now))
            solved = np.linalg.solve(gram, uses.T @ histogram)
            if (solved >= 0).all():
                repeats[now] = solved
                break
            used[now[solved < 0]] = False
            repeats[~used] = 0.0


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece; ``counts``: pieces of each length up to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        if not 1 <= length <= capacity:
            raise ValueError(f"length {length} does not fit a sequence of {capacity}")
        left[length] = count
    next_rank: dict[int, int] = defaultdict(int)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, count: int, first_sequence: int, offset: int) -> None:
        runs.append(Run(length, next_rank[length], count, first_sequence, offset))
        next_rank[length] += count
        left[length] -= count

    if left[capacity]:
        sequences = int(left[capacity])
        place(capacity, sequences, 0, 0)
    patterns = filling_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        for p in np.argsort(-repeats):
            lengths = [int(x) for x in patterns[p] if x]
            there = min(int(left[x]) // lengths.count(x) for x in lengths)
            count = min(int(np.ceil(repeats[p] - 1e-6)), there)
            if repeats[p] <= 1e-6:
                break
            if count:
                offset = 0
                for length in lengths:
                    place(length, count, sequences, offset)
                    offset += length
                sequences += count

    # Open sequences by the room they have: runs of (first sequence, count).
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []

    def open_room(room: int, first: int, count: int) -> None:
        if room and count:
            if not rooms[room]:
                bisect.insort(sizes, room)
            rooms[room].append((first, count))

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                each = min(capacity // length, int(left[length]))
                count = int(left[length]) // each
                for k in range(each):
                    place(length, count, sequences, k * length)
                open_room(capacity - each * length, sequences, count)
                sequences += count
                continue
            room = sizes[at]
            first, count = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(at)
            placed = min(count, int(left[length]))
            open_room(room, first + placed, count - placed)
            place(length, placed, first, capacity - room)
            open_room(room - length, first, placed)
    return runs
