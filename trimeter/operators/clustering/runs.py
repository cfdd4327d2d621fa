"""Operators for multiple clusterings ("runs") of the same points, stored as a log of labels and later corrections.

The log has ``run_id``, ``point_id``, ``cluster_id`` and ``labelled_at``. A null label neither sets nor clears a label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    when,
    zeroifnull,
)

from trimeter.functions.numbers import round_for_ranking
from trimeter.functions.vectors import is_valid_vector
from trimeter.operators.clustering.points import validate_points
from trimeter.operators.clustering.silhouette import exact_silhouette
from trimeter.plans.as_of import join_as_of
from trimeter.plans.scratch import checkpoint


def latest_label() -> Column:
    """Return an aggregate expression for the 32-bit label with the latest ``labelled_at`` (ties: lowest label).

    Timestamp and label are packed into one decimal, since ``max`` over a struct would make Spark sort the whole table.
    """
    scaled_micros = "CAST(unix_micros({}) AS decimal(19, 0)) * 10000000000BD".format
    return expr(
        f"int({scaled_micros('max(labelled_at)')} - max({scaled_micros('labelled_at')} - int(cluster_id)))"
    )


def get_current_labels(label_log: DataFrame) -> DataFrame:
    """Return the latest non-null ``cluster_id`` for each run and point."""
    labelled = label_log.filter(col("cluster_id").isNotNull())
    return labelled.groupBy("point_id", "run_id").agg(
        latest_label().alias("cluster_id")
    )


def join_baseline_labels_as_of(
    label_log: DataFrame, baseline_run: int | None = None
) -> DataFrame:
    """As-of join each log entry to the baseline run's label for the same point, along with that label's timestamp.

    The baseline defaults to the lowest ``run_id``. Its later corrections never affect earlier entries, and if it has
    several labels with the same timestamp, the lowest is used.
    """
    if baseline_run is None:
        (baseline_run,) = label_log.agg(F.min("run_id")).first()
    baseline_log = label_log.filter(
        (col("run_id") == lit(baseline_run)) & col("cluster_id").isNotNull()
    )
    baseline = baseline_log.selectExpr(
        "point_id",
        "cluster_id AS baseline_cluster_id",
        "labelled_at AS baseline_labelled_at",
    )
    return join_as_of(
        label_log, baseline, ["point_id"], "labelled_at", "baseline_labelled_at"
    )


def join_run_labels(points: DataFrame, label_log: DataFrame) -> DataFrame:
    """Join each point to its current label in every run that labels it, and checkpoint the result for reuse."""
    return checkpoint(
        get_current_labels(label_log).join(
            validate_points(points).select("point_id", "features"), "point_id"
        )
    )


def rank_clusterings(
    runs: DataFrame, points: DataFrame, label_log: DataFrame
) -> DataFrame:
    """Rank runs by exact silhouette. ``silhouette`` and ``rank`` are null for runs with fewer than two clusters."""
    scores = exact_silhouette(join_run_labels(points, label_log), by=["run_id"])
    scored = (
        runs.select("run_id", "run_name")
        .join(scores, "run_id", "left")
        .fillna(0, ["n_points", "n_clusters"])
    )
    # An unpartitioned window is safe here: there is one row per run, regardless of the number of points.
    rank_window = Window.orderBy(
        round_for_ranking("silhouette").desc_nulls_last(), "run_id"
    )
    return scored.withColumn(
        "rank", when(col("silhouette").isNotNull(), row_number().over(rank_window))
    )


def validate_clustering_runs(
    runs: DataFrame, points: DataFrame, label_log: DataFrame, dimension: int
) -> DataFrame:
    """Check each run for unlabelled points, invalid vectors and labels outside 0..k-1 before it is scored.

    ``points`` are the raw rows, including invalid vectors. ``labels_valid`` is true if exactly 0..k-1 are in use.
    """
    point_validity = points.select(
        "point_id", is_valid_vector("features", dimension).alias("usable")
    )
    per_label = (
        get_current_labels(label_log)
        .join(point_validity, "point_id", "left")
        .groupBy("run_id", "cluster_id")
        .agg(
            count("usable").alias("known"),
            count_if(col("usable").isNull()).alias("unknown"),
            count_if(~col("usable")).alias("bad"),
        )
    )

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    k = col("k")
    in_range = col("cluster_id").between(0, k.cast("long") - 1).eqNullSafe(True)
    n_clusters = count_if(col("known") > 0)
    n_out_of_range = sum_or_zero(when(~in_range, col("known")))
    per_run = runs.join(per_label, "run_id", "left").groupBy("run_id", "k")
    return per_run.agg(
        sum_or_zero("known").alias("n_labelled"),
        (points.count() - sum_or_zero("known")).alias("n_unlabelled"),
        sum_or_zero("unknown").alias("n_unknown_points"),
        n_clusters.alias("n_clusters"),
        n_out_of_range.alias("n_out_of_range"),
        sum_or_zero("bad").alias("n_bad_features"),
        ((k >= 1) & (n_clusters == k) & (n_out_of_range == 0))
        .eqNullSafe(True)
        .alias("labels_valid"),
    )
