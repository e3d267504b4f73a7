"""The first-order recurrence behind exponential smoothing and GARCH variances."""

import numpy as np


def decayed_sums(inputs: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Solve ``y[t] = decay * y[t - 1] + inputs[t]`` along the first axis, starting from zero.

    Uses a prefix scan that doubles each element's lookback at every step, so a series takes
    O(log n) array operations. ``decay`` may hold one value per column.
    """
    sums = np.array(inputs, dtype=np.float64)
    stride = 1
    while stride < len(sums):
        sums[stride:] += decay**stride * sums[:-stride]
        stride *= 2
    return sums


def smooth(values: np.ndarray, alpha: float) -> np.ndarray:
    """Apply exponential smoothing with factor ``alpha``, seeded with the first value."""
    inputs = alpha * values
    inputs[:1] = values[:1]
    return decayed_sums(inputs, 1 - alpha)
