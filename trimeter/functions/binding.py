"""Helpers that evaluate an expensive expression once per row, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside an array lambda for every element, which makes
    indexing into an inline ``split`` result quadratic in the length of the text.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a column's expression into every filter that references it, but stops at a generator.
    """
    return explode(array(value))


def evaluate_struct_once(struct_col: Column) -> Column:
    """Evaluate a struct once, like ``evaluate_once``, and expand its fields into columns."""
    return inline(array(struct_col))
