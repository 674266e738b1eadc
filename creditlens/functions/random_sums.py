"""How likely the sum of random amounts is to exceed a level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Different sums that are followed one by one; beyond that they are put on a grid.
EXACT_SUMS = 20_000
# Widest distance between the bounds that a grid may leave, and the finest grid.
BOUND_GAP = 0.04
FINEST_GRID = 1 << 20
# Standard deviations on either side of the mean that a grid holds.
REACH = 10


def _exact(draws: list[tuple[np.ndarray, int]], level: int) -> float | None:
    """The chance by adding one draw after the other; None if there are too many different sums."""
    sums, chances = np.zeros(1, np.int64), np.ones(1)
    for amounts, times in draws:
        for _ in range(times if len(np.unique(amounts)) > 1 else 0):
            if len(sums) > EXACT_SUMS:
                return None
            total, where = np.unique(np.add.outer(sums, amounts), return_inverse=True)
            chances = np.bincount(where.ravel(), np.repeat(chances / len(amounts), len(amounts)))
            sums = total
    return float(chances[sums > level].sum())


def _on_grid(draws: list[tuple[np.ndarray, int]], level: int, low: int, high: int) -> float:
    """The chance between two bounds: with all amounts rounded down, and with all rounded up."""
    n_draws = sum(times for _, times in draws)
    mean = sum(times * float(amounts.mean()) for amounts, times in draws)
    deviation = sum(times * float(amounts.var()) for amounts, times in draws) ** 0.5
    low, high = max(low, mean - REACH * deviation), min(high, mean + REACH * deviation)
    size = 1 << max(13, (8 * n_draws).bit_length())
    while True:
        step = (high - low) / (size - 4 * n_draws - 4)
        first = int(low // step) - n_draws - 1
        bounds = []
        for rounded in (np.floor, np.ceil):
            spectrum = np.ones(size // 2 + 1, complex)
            for amounts, times in draws:
                cells = rounded(amounts / step).astype(np.int64) % size
                spectrum *= np.fft.rfft(np.bincount(cells, minlength=size) / len(amounts)) ** times
            chances = np.roll(np.fft.irfft(spectrum, size), -(first % size))
            bounds.append(float(chances[(first + np.arange(size)) * step > level].sum()))
        if bounds[1] - bounds[0] <= BOUND_GAP or size >= FINEST_GRID:
            return min(max(sum(bounds) / 2, 0.0), 1.0)
        size *= 4


def chance_above(draws: Sequence[tuple[Sequence[int], int]], level: int) -> float:
    """The chance that a sum of independent draws is greater than ``level``.

    Each element of ``draws`` holds amounts, of which every draw takes one at
    random, and how many draws there are. Few draws are added exactly. Many
    are put on a grid and added by Fourier transform; the grid is made finer
    until the bounds that its rounding leaves are close together.
    """
    shifted, low, high = [], 0, 0
    for amounts, times in draws:
        if not len(amounts) or times <= 0:
            continue
        amounts = np.asarray(amounts, np.int64)
        # Counted from the most frequent amount, which is then exact on any grid.
        values, count = np.unique(amounts, return_counts=True)
        usual = int(values[count.argmax()])
        level -= usual * times
        low, high = low + (int(values[0]) - usual) * times, high + (int(values[-1]) - usual) * times
        shifted.append((amounts - usual, int(times)))
    if level >= high:
        return 0.0
    if level < low:
        return 1.0
    exact = _exact(shifted, level)
    return _on_grid(shifted, level, low, high) if exact is None else exact
