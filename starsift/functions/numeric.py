"""Arithmetic whose outcome does not depend on summation order or on session settings."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400
# From here on, a double has too few digits left for nine decimals.
_NINE_DECIMALS_LIMIT = 1e6


def is_finite(value: ColumnOrName) -> Column:
    """Whether a number is neither NaN nor infinite; null for null."""
    return F.abs(value) < math.inf


def to_billionths(value: ColumnOrName) -> Column:
    """A number in whole billionths, so that values differing only by summation noise tie."""
    return F.rint(as_column(value) * 1e9)


def round2(value: ColumnOrName) -> Column:
    """Round to 9 decimals to absorb summation noise, then to 2 with halves going to even."""
    # Adding zero turns -0.0 into 0.0.
    rounded = F.rint(to_billionths(value) / 1e7) / 100 + 0.0
    return F.when(F.abs(value) < _NINE_DECIMALS_LIMIT, rounded).otherwise(
        F.bround(value, 2)
    )


def round2_array(values: np.ndarray) -> np.ndarray:
    """``round2`` for the numbers of an array inside a task."""
    small = np.abs(values) < _NINE_DECIMALS_LIMIT
    large = ~small & np.isfinite(values)
    rounded = values.copy()
    rounded[small] = np.rint(np.rint(values[small] * 1e9) / 1e7) / 100 + 0.0
    rounded[large] = [
        float(round(Fraction(repr(value)), 2)) for value in values[large].tolist()
    ]
    return rounded


def utc_year(epoch_seconds: ColumnOrName) -> Column:
    """The UTC calendar year of a Unix time, whatever the session's time zone."""
    days = F.floor(as_column(epoch_seconds) / _SECONDS_PER_DAY)
    return F.year(F.date_from_unix_date(days.try_cast("int")))


def month_start(timestamp: ColumnOrName) -> Column:
    """The first day of a timestamp's month; no zone conversion is applied to a zoneless one."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_label(date: ColumnOrName) -> Column:
    """A date's month as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.year(date), F.month(date))
