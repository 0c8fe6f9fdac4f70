"""Numeric comparisons that are robust to floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when


def rank_key(column: str, decimals: int = 9) -> Column:
    """Return a sort key on which values tie when they are equal to ``decimals`` decimal places.

    Sorts like ``round(column, decimals)`` but avoids allocating a decimal per row.
    """
    return rint(col(column) * 10.0**decimals)


def as_fraction(ratio: float) -> Fraction:
    """Convert a float threshold to the closest fraction with a bounded denominator."""
    return Fraction(ratio).limit_denominator(1_000_000)


def ratio_excess(numerator: Column, denominator: Column, ratio: float) -> Column:
    """Return an integer with the sign of ``numerator / denominator - ratio``, for exact thresholds on counts."""
    threshold = as_fraction(ratio)
    return numerator * threshold.denominator - denominator * threshold.numerator


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))
