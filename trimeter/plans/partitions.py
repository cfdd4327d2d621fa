"""Helpers for sizing partitions and repartitioning DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession

from trimeter.arguments import require_positive
from trimeter.settings import ROWS_PER_TASK, SHUFFLE_PARTITIONS

# Below the first size, task overhead outweighs the gain; at or above the second, file splits give enough parallelism.
MIN_BYTES_PER_TASK = 256 * 1024
AMPLE_BYTES_PER_TASK = 16 * 1024 * 1024

# Caps the task count of steps that need small tasks, as a multiple of the session's shuffle partitions.
MAX_TASKS_PER_SHUFFLE_PARTITION = 16


def spread(df: DataFrame, num_partitions: int, cache: bool = False) -> DataFrame:
    """Repartition ``df`` evenly into exactly ``num_partitions`` partitions, optionally caching the result."""
    require_positive(num_partitions=num_partitions)
    repartitioned = df.repartition(num_partitions)
    return repartitioned.cache() if cache else repartitioned


def repartition_small_input(
    df: DataFrame, unique_key: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work, unless it already has a file per core.

    A small file is read by a single task, no matter how long its rows then take to parse or split.
    """
    require_positive(min_partitions=min_partitions)
    size_bytes = estimate_size_bytes(df)
    n_tasks = max(min_partitions, _usable_parallelism(df, size_bytes))
    if (
        n_tasks == 1
        or size_bytes >= n_tasks * AMPLE_BYTES_PER_TASK
        or (min_partitions == 1 and len(df.inputFiles()) >= n_tasks)
    ):
        return df
    return df.repartition(n_tasks, unique_key)


def fixed_partitions_for(df: DataFrame) -> int:
    """Return the partition count for a shuffle Spark cannot coalesce: the session's setting, or fewer for a small input."""
    size_bytes = estimate_size_bytes(df)
    return min(
        max(1, _usable_parallelism(df, size_bytes), size_bytes // AMPLE_BYTES_PER_TASK),
        SHUFFLE_PARTITIONS.of(df.sparkSession),
    )


def partitions_for_row_count(df: DataFrame, n_rows: float) -> int:
    """``fixed_partitions_for``, or more if that is too few to hold ``n_rows`` in memory."""
    return max(fixed_partitions_for(df), estimate_task_count(df.sparkSession, n_rows))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the tasks needed to sort or hash ``n_rows``. Spark uses compressed sizes, which are a poor proxy for this."""
    return min(
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
        MAX_TASKS_PER_SHUFFLE_PARTITION * SHUFFLE_PARTITIONS.of(spark),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as shown by ``explain("cost")``. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` have already been collected, or are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        df.isLocal()
        or estimate_size_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_hash_join_if_fits(
    df: DataFrame, as_large_as: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join if a partition of ``df`` easily fits in memory, which avoids sorting the other side.

    ``as_large_as`` is a DataFrame of similar size for which the optimizer has a better estimate.
    """
    size_bytes = estimate_size_bytes(df if as_large_as is None else as_large_as)
    fits_in_memory = (
        size_bytes <= SHUFFLE_PARTITIONS.of(df.sparkSession) * AMPLE_BYTES_PER_TASK
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def _usable_parallelism(df: DataFrame, size_bytes: int) -> int:
    return min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
