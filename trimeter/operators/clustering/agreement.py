"""Agreement metrics between two clusterings of the same points, invariant to label permutation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from trimeter.operators.clustering.runs import get_current_labels
from trimeter.plans.skew import join_summary

RUN_PAIR_KEYS = ["run_id", "other_run_id"]


def count_label_overlaps(label_log: DataFrame) -> DataFrame:
    """Build a contingency table for each pair of runs: ``n_points`` per observed ``cluster_id``, ``other_cluster_id``.

    A point has at most one label per run, and its label pairs are pre-aggregated in the task that generates them.
    """
    labels = sort_array(collect_list(struct("run_id", "cluster_id"))).alias("labels")
    labels_per_point = (
        get_current_labels(label_log)
        .repartition("point_id")
        .groupBy("point_id")
        .agg(labels)
    )
    exploded = labels_per_point.select(
        "labels", posexplode("labels").alias("place", "one")
    )
    later_labels = inline(F.slice("labels", col("place") + 2, size("labels"))).alias(
        "other_run_id", "other_cluster_id"
    )
    pairs = exploded.select("one.*", later_labels)
    return pairs.groupBy(*RUN_PAIR_KEYS, "cluster_id", "other_cluster_id").agg(
        count("*").alias("n_points")
    )


def compute_agreement_scores(overlaps: DataFrame) -> DataFrame:
    """Compute the shared ``n_points``, ``adjusted_rand`` and ``nmi`` for each pair of runs.

    ``overlaps`` is the materialized output of ``count_label_overlaps``. ``nmi`` is the mutual information normalized by
    the mean of the two entropies. Identical clusterings score 1 on both metrics, even when the denominator is zero.
    """
    totals = overlaps.groupBy(*RUN_PAIR_KEYS).agg(
        F.sum("n_points").alias("n"), count("*").alias("n_cells")
    )
    sides = {
        "first": "cluster_id, NULL",
        "second": "NULL, other_cluster_id",
        "both": "cluster_id, other_cluster_id",
    }
    stack_args = ", ".join(f"'{side}', {labels}" for side, labels in sides.items())
    group_sizes = (
        join_summary(overlaps, totals, RUN_PAIR_KEYS, "n_cells")
        .selectExpr(
            *RUN_PAIR_KEYS,
            "n",
            "n_points",
            f"stack(3, {stack_args}) AS (side, one, other)",
        )
        .groupBy(*RUN_PAIR_KEYS, "n", "side", "one", "other")
        .agg(F.sum("n_points").alias("size"))
    )
    # Count ordered point pairs as exact decimals, so subtracting them loses no precision on large inputs.
    sums = group_sizes.groupBy(*RUN_PAIR_KEYS, "n").agg(
        *(
            expr(
                f"sum({_ordered_pair_count_sql('size')}) FILTER (WHERE side = '{side}') AS in_{side}"
            )
            for side in sides
        ),
        *(
            expr(
                f"sum(size * log1p((n - size) / size)) FILTER (WHERE side = '{side}') AS h_{side}"
            )
            for side in sides
        ),
    )
    ari_numerator = (
        "double(in_both) * double(pairs - in_first - in_second + in_both)"
        " - double(in_first - in_both) * double(in_second - in_both)"
    )
    ari_denominator = "double(in_first) * double(pairs - in_second) + double(in_second) * double(pairs - in_first)"
    return sums.withColumn("pairs", expr(_ordered_pair_count_sql("n"))).selectExpr(
        *RUN_PAIR_KEYS,
        "n AS n_points",
        f"coalesce(try_divide(2 * ({ari_numerator}), {ari_denominator}), 1D) AS adjusted_rand",
        "coalesce(try_divide(2 * greatest(h_first + h_second - h_both, 0D), h_first + h_second), 1D) AS nmi",
    )


def _ordered_pair_count_sql(count_col: str) -> str:
    return (
        f"CAST({count_col} AS decimal(14, 0)) * CAST({count_col} - 1 AS decimal(14, 0))"
    )
