"""Exchange clustering for class-based language models (Brown et al. 1992; Martin et al. 1998)."""

from __future__ import annotations

import numpy as np


def _f(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int, sweeps: int = 20) -> np.ndarray:
    """Assign units to classes so that a unit's class tells most about the next one's.

    ``pairs[i, j]`` counts how often unit j follows unit i. Each unit in turn moves to the class that gains most in the
    likelihood of the class bigrams, until a sweep moves none. Unit 0 keeps class 0 to itself.
    """
    n = len(pairs)
    pairs = pairs.astype(float)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    order = order[order != 0]
    of = np.zeros(n, int)
    of[order] = np.arange(n - 1) % (n_classes - 1) + 1
    member = np.eye(n_classes)[of]
    after, before = pairs @ member, pairs.T @ member  # of each unit: counts with the classes that follow and precede
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old, own = of[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns, diagonal = table.sum(axis=1), table.sum(axis=0), table.diagonal()
            gain = (_f(table + right) - _f(table)).sum(axis=1) + (_f(table + left[:, None]) - _f(table)).sum(axis=0)
            gain -= _f(diagonal + right) + _f(diagonal + left) - _f(diagonal) - _f(diagonal + right + left + own)
            gain -= _f(rows + right.sum() + own) - _f(rows) + _f(columns + left.sum() + own) - _f(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                of[unit] = new
                moved += 1
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if not moved:
            break
    return of
