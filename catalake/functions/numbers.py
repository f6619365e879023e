"""Exact integer ratios. Floating-point division would round halfway values incorrectly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(28,0)"


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and truncate toward zero; return null if the denominator is 0."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 0) -> Column:
    """Divide two non-negative integers and round half up; return null if the denominator is 0."""
    scale = 10**digits
    numerator = numerator.cast(WIDE_INTEGER)
    denominator = denominator.cast(WIDE_INTEGER)
    return (
        truncated_ratio(numerator * (2 * scale) + denominator, denominator * 2) / scale
    )


def percentage(part: Column, total: Column, digits: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0."""
    return rounded_ratio(part.cast(WIDE_INTEGER) * 100, total, digits)
