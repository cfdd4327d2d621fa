"""Vectors held as ``array<double>``."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    coalesce,
    lit,
    raise_error,
    size,
    when,
    zip_with,
)

# Up to this dimension, it is faster to unroll a computation into per-coordinate expressions, which support codegen.
MAX_UNROLLED_DIMENSION = 4


def all_finite(values: Column | str) -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite elements. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null if the array has a null element and no match.
    return coalesce(
        (array_max(values) < math.inf) & ~array_contains(values, -math.inf), lit(False)
    )


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    return (size(vector) == dimension) & all_finite(vector)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance, or null if either vector is null. A length mismatch raises an error."""
    squared_sum = aggregate(
        zip_with(left, right, lambda x, y: x - y),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )
    lengths_differ = array_size(left) != array_size(right)
    return when(
        lengths_differ, raise_error("squared_distance needs vectors of equal length")
    ).otherwise(squared_sum)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y),
        lit(0.0),
        lambda acc, term: acc + term,
    )
