"""Arithmetic and number parsing that use null as the only missing value.

Spark sorts NaN above infinity and, in ANSI mode, raises on division by zero. These expressions avoid both problems.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    nanvl,
    replace,
    sqrt,
    try_divide,
    when,
)

from marketloom.functions.text import WHITESPACE, strip

# Spark's cast is too permissive for table cells: it also accepts '5F', '1.5D' and 'NaN'.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def divide(numerator: Column, divisor: Column) -> Column:
    """Divide, returning infinity with the numerator's sign for a zero divisor of either sign, and null for 0/0.

    Infinite ratios are still ranked. Replacing them with null would shift the rank of every other company.
    """
    return nan_to_null(
        when(divisor == 0, numerator * math.inf).otherwise(numerator / divisor)
    )


def safe_ratio(numerator: Column, divisor: Column) -> Column:
    """Divide, returning null unless the numerator is finite and the divisor is finite and positive."""
    return finite_or_null(numerator) / positive_or_null(divisor)


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the change relative to ``abs(baseline)``, so a narrowing loss is positive. Null if the baseline is zero."""
    return nan_to_null(try_divide(value - baseline, F.abs(baseline)))


def covariance(left: str, right: str) -> Column:
    """Aggregate two non-null columns into their population covariance, which is exactly zero if either is constant.

    For a constant column, merging partial aggregates leaves a small floating-point error in ``covar_pop``, which would
    produce huge values when used as a divisor.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(both_vary, covar_pop(left, right)).otherwise(0.0)


def correlation(left: str, right: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant."""
    return try_divide(
        covariance(left, right), sqrt(covariance(left, left) * covariance(right, right))
    )


def regression_slope(response: str, predictor: str) -> Column:
    """Aggregate two non-null columns into their least-squares slope, or null if ``predictor`` is constant."""
    return try_divide(covariance(response, predictor), covariance(predictor, predictor))


def parse_number(text: Column) -> Column:
    """Parse a number such as ``+3``, ``.5``, ``7.`` or ``1e2``, ignoring outer whitespace. Invalid input gives null."""
    return when(
        text.rlike(_build_padded_pattern(_NUMBER_PATTERN)), _cast_to_number(text)
    )


def parse_cell(cell: Column) -> Column:
    """Parse a numeric screener cell, dropping trailing percent signs without scaling, so ``12%`` becomes 12."""
    return when(is_number_cell(cell), _cast_to_number(replace(cell, lit("%"))))


def is_number_cell(cell: Column) -> Column:
    """Check whether ``parse_cell`` would return a number. Returns null for null input."""
    return cell.rlike(_build_padded_pattern(f"{_NUMBER_PATTERN}%*+"))


def _build_padded_pattern(pattern: str) -> str:
    return rf"\A[{WHITESPACE}]*?{pattern}[{WHITESPACE}]*?\z"


def _cast_to_number(text: Column) -> Column:
    """Cast to double. The cast ignores ASCII whitespace, so the slow Unicode strip is only a rarely needed fallback."""
    return coalesce(text.try_cast("double"), strip(text).try_cast("double"))
