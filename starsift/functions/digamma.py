"""Vectorized exp(digamma(x)) for NumPy arrays inside a Spark task."""

import numpy as np

# Linear interpolation with this many knots is accurate to about ten digits.
_NUM_KNOTS = 2**15


def _ratios() -> np.ndarray:
    """Tabulate exp(digamma(y)) / y for evenly spaced values of 1 / y from 0 to just over 1.

    Uses the same series as Spark's digamma, which is 3e-9 below the true value, so results match.
    """
    y = _NUM_KNOTS / np.arange(1, _NUM_KNOTS + 2)
    recurrence_sum = sum(np.where(y + i < 49, 1 / (y + i), 0) for i in range(49))
    shifted = np.maximum(y, y % 1 + 49)
    series = (
        0.5 / shifted
        + (1 / 12 + (1 / 120 - 1 / 252 / shifted**2) / shifted**2) / shifted**2
    )
    return np.append(1, shifted / y * np.exp(-series - recurrence_sum))


_SLOPES = np.diff(_RATIOS := _ratios())
_INTERCEPTS = _RATIOS[:-1] - _SLOPES * np.arange(len(_SLOPES))


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for positive x.

    Uses digamma(x) = digamma(x + 1) - 1 / x and interpolates the smooth term from a lookup table.
    """
    shifted = x + 1
    result = _NUM_KNOTS / shifted
    knot_indices = result.astype(np.intp)
    result *= _SLOPES.take(knot_indices)
    result += _INTERCEPTS.take(knot_indices)
    result *= shifted
    result *= np.exp(np.divide(-1, x, out=shifted), out=shifted)
    return result
