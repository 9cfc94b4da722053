"""Cutting-stock plans by column generation, over a histogram of piece lengths.

The plan's size depends on the number of distinct lengths, never on the number of pieces, so it is made on
the driver in a few seconds for any corpus.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits: an unbounded knapsack by dynamic programming."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        best[room], taken[room] = best[room - 1], -1
        if fits:
            worth = best[room - lengths[:fits]] + values[:fits]
            i = int(worth.argmax())
            if worth[i] > best[room] + 1e-12:
                best[room], taken[room] = worth[i], i
    column, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            column[taken[room]] += 1
            room -= lengths[taken[room]]
    return best[capacity], column


def fractional_plan(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often each is used, at most ``gap`` above the linear program's optimum.

    Revised simplex: the dual values price the lengths, the knapsack finds the column that improves most, and
    the ratio test picks the one it replaces.
    """
    n = len(lengths)
    patterns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    while True:
        duals = inverse.sum(axis=0)
        value, column = best_pattern(duals, lengths, capacity)
        if value <= 1 + gap:  # the optimum is at least the present total divided by this value
            return patterns, np.maximum(use, 0)
        change = inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * change
        use[out] = ratio[out]
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[:, out] = column


def first_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack what rounding leaves over: the longest pieces first, each pattern filled with the longest that fits."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    out = []
    while left:
        room, pattern = capacity, {}
        for length in list(left):
            n = min(left[length], room // length)
            if n:
                pattern[length] = n
                room -= n * length
                left[length] -= n
                if not left[length]:
                    del left[length]
        out.append(pattern)
    return out


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that every piece counted in ``counts`` has exactly one place."""
    if not counts:
        return []
    lengths = np.array(sorted(counts))
    demand = np.array([counts[int(x)] for x in lengths], float)
    patterns, use = fractional_plan(lengths, demand, capacity)
    out, left = [], {int(x): counts[int(x)] for x in lengths}
    for column, times in zip(patterns.T, np.floor(use + 1e-6).astype(int)):
        pattern = {int(x): int(n) for x, n in zip(lengths, column) if n}
        times = min([int(times), *(left[x] // n for x, n in pattern.items())])
        if times > 0:
            out.append((pattern, times))
            for x, n in pattern.items():
                left[x] -= n * times
    return out + [(pattern, 1) for pattern in first_fit(left, capacity)]
