"""Sliding time-window aggregates that run in linear time and distribute hot keys across tasks.

Spark recomputes a bounded range frame for every row, which is quadratic for a hot key. This module splits time into
blocks as wide as the frame and copies each row into the next block, flagged ``_is_guest``. A frame is then a prefix of
one block plus a suffix of the previous one, computed as two running aggregates in opposite directions. Nothing is
subtracted, so a very large value cannot degrade the precision of frames that no longer contain it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    rint,
    when,
    zeroifnull,
)

from trimeter.arguments import require_positive
from trimeter.functions.dates import Duration, duration_to_ticks, time_to_ticks
from trimeter.plans.running import MERGE_FUNCTIONS, RunningAggregate, running

# Values are split into a multiple of 1/GRID_SIZE, whose sums and squares are exact, and a small residual.
GRID_SIZE = 1024


class RangeFrame(NamedTuple):
    """A window frame of the rows up to ``width`` before the current row, or after it if ``ahead`` is set.

    ``with_ties`` also includes all rows with the same time as the current row.
    """

    width: Duration
    with_ties: bool = True
    ahead: bool = False


def aggregate_frames(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frame: RangeFrame,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of the ``aggregates``, computed over each row's frame; null if the frame is empty.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with a value expression. The expressions may reference
    ``input_cols``, the only non-key columns copied into the next block. ``keys`` and ``time_col`` must be non-null, and
    ``df`` should be cheap to recompute.
    """
    width = duration_to_ticks(frame.width)
    require_positive(width=width)
    ticks = time_to_ticks(df, time_col) * (-1 if frame.ahead else 1)
    is_copy = col("_is_guest")
    replicated = df.withColumn("_is_guest", explode(lit([False, True]))).select(
        *(
            (
                name
                if name in (*keys, *input_cols)
                else when(~is_copy, col(name)).alias(name)
            )
            for name in df.columns
        ),
        is_copy,
        (ticks - pmod(ticks, width) + is_copy.cast("long") * width).alias("_block"),
        pmod(ticks, width).alias("_phase"),
    )
    running_aggs, merged_cols = {}, []
    for name, (aggregate, value) in aggregates.items():
        running_aggs[f"_own_{name}"] = RunningAggregate(
            aggregate, when(~is_copy, value), frame.with_ties
        )
        running_aggs[f"_guest_{name}"] = RunningAggregate(
            aggregate, when(is_copy, value), later=True
        )
        merged_cols.append(
            MERGE_FUNCTIONS[aggregate](
                col(f"_own_{name}"), col(f"_guest_{name}")
            ).alias(name)
        )
    return (
        running(replicated, [*keys, "_block"], "_phase", running_aggs)
        .filter(~is_copy)
        .select(*df.columns, *merged_cols)
    )


def add_frame_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, frame: RangeFrame
) -> DataFrame:
    """Add ``frame_count``, the number of rows with the same key in each row's frame."""
    counted = aggregate_frames(
        df, keys, time_col, frame, {"frame_count": (F.sum, lit(1))}
    )
    return counted.withColumn("frame_count", zeroifnull("frame_count"))


def add_frame_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, frame: RangeFrame, value_col: str
) -> DataFrame:
    """Add ``frame_count``, ``frame_mean`` and the population ``frame_variance`` of ``value_col``, which must be finite.

    Unlike a naive sum of squares, the variance is numerically stable when the values are nearly equal.
    """
    rounded = _round_to_grid(col(value_col))
    residual = col(value_col) - rounded
    terms = {"_n": lit(1), "_sum": rounded, "_squares": rounded * rounded}
    terms |= {
        "_rest_sum": residual,
        "_rest_squares": residual * (rounded + col(value_col)),
    }
    summed = aggregate_frames(
        df,
        keys,
        time_col,
        frame,
        {name: (F.sum, term) for name, term in terms.items()},
        [value_col],
    )

    n, total, squares, residual_total, residual_squares = map(col, terms)
    pivot = _round_to_grid(total / n)
    mean_offset = (total - n * pivot + residual_total) / n
    centered_squares = (squares - 2 * pivot * total + n * pivot * pivot) + (
        residual_squares - 2 * pivot * residual_total
    )
    return summed.select(
        *df.columns,
        zeroifnull(n).alias("frame_count"),
        (pivot + mean_offset).alias("frame_mean"),
        when(
            n > 0, greatest(centered_squares / n - mean_offset * mean_offset, lit(0.0))
        ).alias("frame_variance"),
    )


def _round_to_grid(value: Column) -> Column:
    return rint(value * GRID_SIZE) / GRID_SIZE
