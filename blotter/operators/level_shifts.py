"""Find the points at which the level of a series shifts.

A series is divided into periods so that the squared distances from each
period's mean, plus a charge per period, are smallest.  Dynamic programming from
the end finds the best division exactly: the best one from some point on starts
with one period, followed by the best division of the rest.
"""

from __future__ import annotations

import numpy as np

#: Costs less than this apart are equal.
SAME_COST = 1e-6


def level_periods(counts: np.ndarray, charge: float) -> list[tuple[int, int, float]]:
    """Start, length and mean of the periods of ``counts`` (whole numbers) with the lowest cost.

    Of equally good divisions the one with the fewest periods wins, then the
    one whose periods start earliest, compared from the first on.
    """
    n = len(counts)
    sums, squares = (np.concatenate(([0], np.cumsum(c))) for c in (counts, counts * counts))
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for start in range(n - 1, -1, -1):
        total = sums[start + 1 :] - sums[start]
        spread = squares[start + 1 :] - squares[start] - total * total / np.arange(1, n - start + 1)
        costs = spread + charge + cost[start + 1 :]
        best = np.flatnonzero(costs < costs.min() + SAME_COST)
        best = best[np.argmin(periods[start + 1 :][best])]
        cost[start], periods[start], following[start] = costs[best], periods[start + 1 + best] + 1, start + 1 + best
    found, start = [], 0
    while start < n:
        end = int(following[start])
        found.append((start, end - start, float(sums[end] - sums[start]) / (end - start)))
        start = end
    return found
