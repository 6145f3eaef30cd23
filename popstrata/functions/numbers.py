"""Numeric parsing and arithmetic that never fail a job, with or without ANSI mode."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals, so it would parse a malformed value like "12d" as 12.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+\z"
)
_MAX_DOUBLE = sys.float_info.max
# Below this magnitude, floating-point error is under 0.001, too small to cross a rounding tie.
_FAST_ROUND_LIMIT = 1e12
_NEAR_TIE_THRESHOLD = 0.499
# For these scales, 10**scale is exactly representable as a double.
_EXACT_SCALES = range(10)


def parse_double(column: str) -> Column:
    """Parse a decimal, NaN or Infinity as a double, ignoring outer whitespace; null if invalid."""
    text = F.col(column)
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and +/-Infinity, and null for null input."""
    return F.abs(value) <= _MAX_DOUBLE


def is_valid_amount(value: Column) -> Column:
    """Return true for a valid population count (finite and non-negative); null for null input.

    The square root of a negative number is NaN, so one comparison checks both bounds. With two
    comparisons, predicate pushdown would cause the source string to be parsed twice.
    """
    return F.sqrt(value) <= _MAX_DOUBLE


def amount_or_null(column: str) -> Column:
    """Return the value if it passes :func:`is_valid_amount`, otherwise null."""
    value = F.col(column)
    return F.when(is_valid_amount(value), value)


def fast_round(value: Column, digits: int) -> Column:
    """Return the same result as ``F.round(value, digits)`` at a fraction of the cost.

    Spark rounds a double by converting it to a string and parsing that as a decimal. This is only
    necessary near a rounding tie; elsewhere, floating-point arithmetic gives the same double.
    """
    if digits not in _EXACT_SCALES:
        return F.round(value, digits)
    scaled = value * 10.0**digits
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < _NEAR_TIE_THRESHOLD) & (
        F.abs(scaled) < _FAST_ROUND_LIMIT
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.when(use_fast_path, rounded / 10.0**digits + 0.0).otherwise(
        F.round(value, digits)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100
