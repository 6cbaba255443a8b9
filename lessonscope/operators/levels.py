"""Lasting levels of a series: where it shifts, and by how much."""

from __future__ import annotations

import numpy as np


def level_starts(series: np.ndarray, penalty: float) -> list[int]:
    """Where each run begins when the series is cut into runs of steady level.

    The squared deviations from the runs' means, plus ``penalty`` times the
    variance and the logarithm of the length for each cut, are least.  Ties go to fewer
    cuts, then to earlier ones.  Takes time in proportion to the square of the length.
    """
    n = len(series)
    price = penalty * float(np.var(series)) * np.log(n)
    sums = np.concatenate([[0.0], np.cumsum(series, dtype=float)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(series, dtype=float))])
    close = 1e-9 * (squares[-1] + 1)
    # Of the rest of the series from each place: cost, cuts, and where its first run ends.
    cost, cuts, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        more = (ends < n).astype(int)
        costs = squares[ends] - squares[start] - total * total / (ends - start) + price * more + cost[ends]
        best = np.flatnonzero(costs <= costs.min() + close)
        best = best[np.argmin((more + cuts[ends])[best])]
        end[start], cost[start], cuts[start] = ends[best], costs[best], (more + cuts[ends])[best]
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts
