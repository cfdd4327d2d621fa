"""Within-cluster and between-cluster scatter, rolled up by day, by month and overall."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    grouping_id,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from trimeter.functions.binding import evaluate_struct_once
from trimeter.functions.dates import utc_day
from trimeter.functions.numbers import ZERO_TOLERANCE
from trimeter.operators.clustering.centres import (
    compute_cluster_moments,
    pooled_moments,
)
from trimeter.operators.clustering.points import validate_points, get_feature_dimension
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import join_summary

# Ordered from finest to coarsest: the level at index i has i grouping columns rolled up.
ROLLUP_LEVELS = ["day", "month", "all"]


def moments_rollup(points: DataFrame, time_col: str) -> DataFrame:
    """Compute cluster moments for each ``level`` and ``period`` (a UTC day, the first day of a month, or null).

    Points with a null timestamp get a null period at the day and month levels; those rows are not subtotals. The points
    are scanned once and pre-aggregated by day, and only the daily aggregates are rolled up.
    """
    # Wrap the day in a struct so that a null day is still a valid key.
    dated_points = points.withColumn("dated", struct(utc_day(time_col).alias("day")))
    daily_moments = compute_cluster_moments(dated_points, ["dated"]).selectExpr(
        "cluster_id",
        "trunc(dated.day, 'month') AS month",
        "dated.day",
        "struct(n_points, centroid, sse) AS moments",
    )
    grouped = daily_moments.groupingSets(
        [["cluster_id", "month", "day"], ["cluster_id", "month"], ["cluster_id"]],
        "cluster_id",
        "month",
        "day",
    )
    # The collected arrays are bounded: at most one element per calendar day.
    collected = grouped.agg(
        grouping_id().alias("rolled_up"),
        sort_array(collect_list("moments")).alias("days"),
    )
    pooled = aggregate(F.slice("days", 2, size("days")), col("days")[0], pooled_moments)
    level = lit(ROLLUP_LEVELS)[bit_count("rolled_up")].alias("level")
    return collected.select(
        level,
        coalesce("day", "month").alias("period"),
        "cluster_id",
        evaluate_struct_once(pooled),
    )


def scatter_rollup(points: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """For each ``level`` and ``period``, sum the squared distances from points to their cluster centroid
    (``within_scatter``) and from centroids to the period mean, weighted by cluster size (``between_scatter``).

    ``variance_ratio`` is the Calinski-Harabasz index. It is null for a single cluster or zero within-cluster scatter.
    """
    points = validate_points(points)
    moments = moments_rollup(points, time_col).selectExpr(
        "struct(level, period) AS group", "n_points", "centroid", "sse"
    )
    clusters = materialize(moments, "moments-rollup")
    # Centre on the largest cluster's centroid to avoid losing precision far from the origin.
    anchors = clusters.groupBy("group").agg(
        max_by("centroid", "n_points").alias("anchor"), count("*").alias("k")
    )
    n = col("n_points")
    deltas = [
        expr(f"centroid[{axis}] - anchor[{axis}]")
        for axis in range(get_feature_dimension(points))
    ]
    between_scatter = reduce(
        add,
        (
            F.sum(n * delta * delta) - F.sum(n * delta) ** 2 / F.sum(n)
            for delta in deltas
        ),
    )
    per_period = join_summary(clusters, anchors, ["group"], "k").groupBy(
        "group.level", "group.period"
    )
    scatter = per_period.agg(
        F.sum(n).alias("n_points"),
        count("*").alias("n_clusters"),
        F.sum("sse").alias("within_scatter"),
        between_scatter.alias("between_scatter"),
    )
    ratio = (
        "between_scatter / (n_clusters - 1) * (n_points - n_clusters) / within_scatter"
    )
    is_defined = f"n_clusters > 1 AND within_scatter >= {ZERO_TOLERANCE}"
    return scatter.withColumn(
        "variance_ratio", expr(f"if({is_defined}, {ratio}, NULL)")
    )
