"""Exact sums that support retracting values without rounding error.

In floating point, adding and then subtracting an extreme outlier loses the other ratings to
catastrophic cancellation. Decimals are exact but have limited range, so values are bucketed into
magnitude *tiers*, each with its own decimal sum. Typical values fall in tier 0, which preserves
15 decimal places.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DECADES_PER_TIER = 11
# Enough tiers to cover the largest double.
ALL_TIERS = range(29)


def magnitude_tier(value_col: str) -> Column:
    """Return the magnitude tier of the named column, whose values must be finite."""
    return F.expr(f"int(log10(greatest(abs(`{value_col}`), 1D)) / {DECADES_PER_TIER})")


def tier_contribution(value_col: str, tier: int) -> Column:
    """Return a value's scaled contribution to a tier's sum, or 0 if null or in another tier."""
    scaled = F.when(
        magnitude_tier(value_col) == tier, F.col(value_col) / _tier_scale(tier)
    )
    return F.coalesce(scaled.cast("decimal(27, 15)"), F.lit(0).cast("decimal(27, 15)"))


def mean_from_tier_sums(tier_sums: Mapping[int, Column], n: Column) -> Column:
    """Return the mean of ``n`` values from their per-tier sums, or null if ``n`` is 0."""
    terms = (
        F.try_divide(total.cast("double"), n) * _tier_scale(tier)
        for tier, total in tier_sums.items()
    )
    return reduce(operator.add, terms)


def _tier_scale(tier: int) -> float:
    return float(10 ** (DECADES_PER_TIER * tier))
