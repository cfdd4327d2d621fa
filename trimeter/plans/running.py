"""Per-key running aggregates that distribute the rows of a hot key across tasks.

A plain window would send all rows of a key to one task. This module splits large keys into time segments, runs the
window within each segment and merges in the aggregate of the other segments, so rows are shuffled once and never
materialized. Rows exactly on a segment boundary, which may be arbitrarily many, need no window and are not co-located.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from trimeter.functions.binding import evaluate_once
from trimeter.plans.partitions import fixed_partitions_for, estimate_task_count
from trimeter.plans.scratch import checkpoint

# With this many boundaries per task, even the largest segment holds at most about one task's share of the rows.
BOUNDARIES_PER_TASK = 16

_IS_ON_BOUNDARY = "_stretch % 2 = 1"

# Maps each aggregate to the function that merges two of its partial results.
MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` over a key's preceding rows, or its following rows if ``later`` is set.

    The result is null if there are no such rows. ``with_ties`` includes rows with the same time, including the current
    row. Without it, times must be integers.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    with_ties: bool = True
    later: bool = False

    def over(self, partition_cols: Sequence[str], time_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(time_col) if self.later else time_col
        )
        frame = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow if self.with_ties else -1
        )
        return self.aggregate(self.value).over(frame)


def with_running_totals(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``running_count`` and ``running_sum`` per key, ordered by ``time_col`` and including ties."""
    totals = {
        "running_count": RunningAggregate(F.sum, lit(1)),
        "running_sum": RunningAggregate(F.sum, col(value_col)),
    }
    return running(df, [key], time_col, totals)


def running(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column for each of the named running ``aggregates``.

    ``keys`` and ``time_col`` must be non-null, and ``df`` must be deterministic because it is read more than once.
    """
    if not keys:
        raise ValueError(
            "name at least one key; for a single history, add a constant column"
        )
    n_rows = df.count()
    # Use a fixed count: Spark would coalesce partitions by compressed size, which is tiny for duplicated rows.
    n_tasks = max(
        fixed_partitions_for(df), estimate_task_count(df.sparkSession, n_rows)
    )
    segmented = _with_range_segments(
        df, keys, time_col, n_rows, BOUNDARIES_PER_TASK * n_tasks
    )
    segment_keys = [*keys, "_stretch"]
    partition_key = when(expr(_IS_ON_BOUNDARY), spark_partition_id()).otherwise(
        F.hash(*segment_keys)
    )
    repartitioned = segmented.withColumn(
        "_task", pmod(partition_key, n_tasks)
    ).repartitionById(n_tasks, "_task")
    partials = repartitioned.withColumns(
        {
            name: agg.over([*segment_keys, "_task"], time_col)
            for name, agg in aggregates.items()
        }
    )
    merged_cols = (
        MERGE_FUNCTIONS[agg.aggregate](
            when(~expr(_IS_ON_BOUNDARY), col(name)), col("_carried")[name]
        ).alias(name)
        for name, agg in aggregates.items()
    )
    offsets = _compute_segment_offsets(segmented.filter("_is_cut"), keys, aggregates)
    return partials.join(broadcast(offsets), segment_keys, "left").select(
        *df.columns, *merged_cols
    )


def _with_range_segments(
    df: DataFrame, keys: Sequence[str], time_col: str, n_rows: int, n_boundaries: int
) -> DataFrame:
    """Add ``_is_cut`` (whether the key has boundaries) and the segment ID ``_stretch``: 2i before boundary i, 2i + 1 on it.

    Boundaries are the times of about ``n_boundaries`` sampled rows (at most twice that many), so each key gets them in
    proportion to its row count. They affect only the partitioning, not the result.
    """
    max_boundaries = 2 * n_boundaries
    sample = (
        df.select(*keys, time_col)
        .sample(n_boundaries / max(n_rows, n_boundaries), seed=0)
        .limit(max_boundaries)
    )
    boundaries = checkpoint(
        sample.groupBy(*keys).agg(sort_array(collect_set(time_col)).alias("_cuts"))
    )
    indexed = df.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_below", lit(0)
    )
    index = col("_below")
    # Binary search for the number of earlier boundaries, unrolled so that Spark can generate code for it.
    for power in reversed(range(max_boundaries.bit_length())):
        next_index = index + (1 << power)
        is_earlier = get("_cuts", next_index - 1) < col(time_col)
        indexed = indexed.withColumn(
            "_below", when(is_earlier, next_index).otherwise(index)
        )
    # The optimizer would otherwise inline this join key through every step, tripling the expression size each time.
    segment_id = evaluate_once(
        2 * index + get("_cuts", index).eqNullSafe(col(time_col)).cast("int")
    )
    return indexed.select(
        *df.columns, isnotnull("_cuts").alias("_is_cut"), segment_id.alias("_stretch")
    )


def _compute_segment_offsets(
    segmented: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each segment's offset: the running aggregates over the key's other segments, plus ties on a boundary.

    Returns at most three rows per boundary.
    """

    def build_offset(name: str, agg: RunningAggregate) -> Column:
        boundary_agg = agg._replace(value=col(name))
        interior_agg = boundary_agg._replace(with_ties=False)
        return when(
            expr(_IS_ON_BOUNDARY), boundary_agg.over(keys, "_stretch")
        ).otherwise(interior_agg.over(keys, "_stretch"))

    segment_aggs = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    offsets = struct(
        *(build_offset(name, agg).alias(name) for name, agg in aggregates.items())
    )
    return (
        segmented.groupBy(*keys, "_stretch")
        .agg(*segment_aggs)
        .select(*keys, "_stretch", offsets.alias("_carried"))
    )
