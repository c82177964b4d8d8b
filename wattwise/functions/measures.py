"""Measures of actual against estimated consumption."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_hour_estimate(annual, share) -> Column:
    """Estimated consumption of a half hour: annual estimate times its profile share.

    The share is a fraction of the year, so there is no division by 100.
    """
    return _col(annual) * _col(share)


def relative_deviation(actual, estimate) -> Column:
    """``(actual - estimate) / estimate``; NULL for a NULL reading or a zero estimate."""
    return F.try_divide(_col(actual) - _col(estimate), _col(estimate))


def scaled_magnitude(x, factor) -> Column:
    """``|x * factor|``."""
    return F.abs(_col(x) * factor)


def upward_correction(x, factor: float = 0.05) -> Column:
    """``|x * factor| + x``: moves every value up, so 2 becomes 2.1 and -1 becomes -0.95."""
    return scaled_magnitude(x, factor) + _col(x)
