"""Top-N queries and global rankings that never sort an entire table or group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
)

from trimeter.plans.scratch import checkpoint, working_tables
from trimeter.plans.skew import SALT_COLUMN, join_summary, row_salt
from trimeter.settings import SHUFFLE_PARTITIONS, Setting

# Up to this rank, Spark applies the per-group limit within each task before the shuffle.
GROUP_LIMIT_THRESHOLD = Setting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)


def top_n(rows: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a 1-based ``rank``. Each task emits only its local top N."""
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with a 1-based ``rank``."""

    def limit_per_group(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= limit)

    spark = rows.sparkSession
    if limit > GROUP_LIMIT_THRESHOLD.of(spark):
        salted = rows.withColumn(
            SALT_COLUMN, pmod(row_salt(rows), SHUFFLE_PARTITIONS.of(spark))
        )
        rows = limit_per_group(salted, *keys, SALT_COLUMN).drop(SALT_COLUMN)
    return limit_per_group(rows, *keys)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the 1-based global row number by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the preceding partitions' sizes.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last")).alias("_shift"),
    )
    rank = (col("_serial") + col("_shift")).alias("rank")
    return partitioned.join(broadcast(offsets), "_range").select(*rows.columns, rank)


def with_global_rank(rows: DataFrame, score: Column, tiebreaker_col: str) -> DataFrame:
    """Rank every row by ``score`` descending, then by the unique column ``tiebreaker_col``.

    ``rank`` is 1-based with no gaps; ``shared_rank`` is the minimum rank among rows with the same score.
    """
    ranked = with_global_row_number(
        rows.withColumn("_score", score), [desc("_score"), tiebreaker_col]
    )
    ties = ranked.groupBy("_score").agg(
        F.min("rank").alias("shared_rank"), count("*").alias("_n_tied")
    )
    return join_summary(ranked, ties, ["_score"], "_n_tied").select(
        *rows.columns, "rank", "shared_rank"
    )


def weighted_cuts(
    rows: DataFrame, value: Column, weight: Column, n_parts: int
) -> pa.Table:
    """Compute exact weighted quantiles: the ``first`` value of each equal-weight ``part`` of the ascending values.

    Equal values all go to the part that contains the midpoint of their weight, so some parts may be missing. Weights
    must be positive integers, and null values are ignored. At most ``n_parts`` rows are collected.
    """
    value_weights = (
        rows.groupBy(value.alias("value"))
        .agg(F.sum(weight).alias("weight"))
        .filter("value IS NOT NULL")
    )
    with working_tables(rows.sparkSession) as materializer:
        partitioned = materializer(
            value_weights.repartitionByRange("value").withColumn(
                "range", spark_partition_id()
            )
        )
        # One row per shuffle partition, so both the windows and the broadcast are bounded.
        totals = partitioned.groupBy("range").agg(
            F.sum("weight").cast("decimal(20, 0)").alias("own")
        )
        offsets = totals.selectExpr(
            "range",
            "sum(own) OVER (ORDER BY range) - own AS shift",
            "sum(own) OVER () AS total",
        )
        cumulative_weight = (
            "shift + sum(weight) OVER (PARTITION BY range ORDER BY value)"
        )
        part_expr = f"int((2 * ({cumulative_weight}) - weight) * {n_parts} div (2 * total)) AS part"
        bucketed = partitioned.join(broadcast(offsets), "range").selectExpr(
            "value", part_expr
        )
        return (
            bucketed.groupBy("part")
            .agg(F.min("value").alias("first"))
            .toArrow()
            .sort_by("part")
        )
