"""Helpers for parsing, validating and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, when

# Numeric formats accepted in input files. Spark's casts alone would also accept "NaN", "1d" and "0x1p3".
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# Smaller differences are treated as floating-point error in sign, threshold and change checks.
NOISE_TOLERANCE = 1e-9

# Bound on the floating-point residual between two equal sums of typical magnitude, added in different orders.
ZERO_TOLERANCE = 1e-12

RANKING_DECIMALS = 6

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY within each group.
QUANTILE_ACCURACY = 400


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def parse_decimal(field: Column) -> Column:
    """Parse a string field as a double, returning null if it is not a finite decimal number."""
    value = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score for ranking so that mathematically equal values, such as 5 - 7/3 and 4 - 4/3, tie."""
    return F.round(score, RANKING_DECIMALS)


def short_decimal(value: Column) -> Column:
    """Format a value at 32-bit precision, such as ``3.0`` or ``2.6666667``. Near-zero residuals become ``0.0``."""
    return (
        when(F.abs(value) < ZERO_TOLERANCE, 0.0)
        .otherwise(value)
        .cast("float")
        .cast("string")
    )


def integer_divide(total: Column, count: Column) -> Column:
    """Return ``total / count`` truncated to an integer, or null when ``count`` is 0."""
    return call_function("div", total, nullifzero(count))
