"""Refinement of an existing clustering, by reassigning points or removing poorly fitting ones."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from trimeter.arguments import require_positive
from trimeter.functions.numbers import NOISE_TOLERANCE
from trimeter.operators.clustering.centres import (
    Centres,
    compute_cluster_moments,
    pooled_moments,
)
from trimeter.operators.clustering.points import (
    select_cluster_members,
    get_feature_dimension,
)
from trimeter.operators.clustering.silhouette import score_points
from trimeter.plans.partitions import can_broadcast
from trimeter.plans.scratch import checkpoint, materialize

# Points are rescored against the centres of at most this many earlier iterations before the rest are materialized.
MAX_RETESTS = 3

# Subtracting moments loses too much precision once a cluster's SSE falls below this fraction of its last measured SSE.
MIN_REMAINING_SCATTER_RATIO = 0.01


def run_lloyd_iterations(
    points: DataFrame, centres: Centres, iterations: int
) -> Centres:
    """Run Lloyd's algorithm: move each centre to the mean of its assigned points, and drop centres that have none.

    Only the centres carry over between iterations, so each iteration is a single scan and lineage does not grow.
    """
    for _ in range(iterations):
        moments = compute_cluster_moments(centres.assign(points), centres.by)
        previous = centres
        centres = Centres.at_centroids(moments, centres.dimension, centres.by)
        if centres.local is not None and centres.local.equals(previous.local):
            break
    return centres


def refine_clusters(points: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Reassign points to their nearest centroid until convergence or ``max_iterations`` is reached."""
    require_positive(max_iterations=max_iterations)
    members = checkpoint(select_cluster_members(points))
    initial_centres = Centres.at_centroids(
        compute_cluster_moments(members), get_feature_dimension(members)
    )
    centres = run_lloyd_iterations(members, initial_centres, max_iterations - 1)
    refined = centres.assign(
        members.withColumnRenamed("cluster_id", "given_cluster_id")
    )
    return refined.select("point_id", "given_cluster_id", "cluster_id")


def trim_misplaced_points(points: DataFrame) -> DataFrame:
    """Repeatedly remove all points with a negative silhouette and rescore the rest, until none is negative.

    Every point is returned, with the iteration it was ``removed_in`` (null if retained) and its last ``silhouette``.
    Each iteration is a single scan, since the moments of the removed rows are subtracted from the centres. Later scans
    exclude those rows with an anti join on their ids or, if there are too many to broadcast, by rescoring the points
    against that iteration's centres. The remaining points are materialized only if such rescoring would accumulate.
    """
    is_misplaced = (col("silhouette") < -NOISE_TOLERANCE).eqNullSafe(True)
    remaining = base_points = select_cluster_members(points)
    centres = _compute_exact_centres(remaining)
    results = []
    removed_id_dfs = []
    n_retests = 0
    while True:
        scored = score_points(remaining, centres).select(
            "point_id", "cluster_id", "features", "silhouette"
        )
        removed = materialize(scored.filter(is_misplaced), "misplaced-points")
        if removed.isEmpty():
            break
        results.append(removed.withColumn("removed_in", lit(len(results) + 1)))
        if can_broadcast(
            reduce(DataFrame.union, removed_id_dfs, removed.select("point_id"))
        ):
            removed_id_dfs.append(removed.select("point_id"))
        elif n_retests < MAX_RETESTS and centres.local is not None:
            base_points = select_cluster_members(
                score_points(base_points, centres).filter(~is_misplaced)
            )
            n_retests = n_retests + 1
        else:
            base_points = materialize(
                select_cluster_members(scored.filter(~is_misplaced)), "survivors"
            )
            removed_id_dfs = []
            n_retests = 0
        remaining = (
            base_points.join(
                reduce(DataFrame.union, removed_id_dfs), "point_id", "anti"
            )
            if removed_id_dfs
            else base_points
        )
        centres = _subtract_removed_members(centres, removed) or _compute_exact_centres(
            remaining
        )
    results.append(scored.withColumn("removed_in", lit(None).cast("int")))
    return reduce(DataFrame.union, results).select(
        "point_id", "cluster_id", "removed_in", "silhouette"
    )


def _compute_exact_centres(members: DataFrame) -> Centres:
    return Centres.of_moments(
        compute_cluster_moments(members).withColumn("measured_sse", col("sse")),
        get_feature_dimension(members),
    )


def _subtract_removed_members(centres: Centres, removed: DataFrame) -> Centres | None:
    """Subtract the removed points from the centres, or return None if a cluster shrinks too much to stay accurate."""
    negated_moments = expr(
        "struct(-n_points AS n_points, centroid, -sse AS sse) AS gone"
    )
    joined = centres.table.join(
        compute_cluster_moments(removed).select("cluster_id", negated_moments),
        "cluster_id",
        "left",
    )
    current = struct("n_points", "centroid", "sse")
    delta = col("gone")
    remaining = when(isnull(delta), current).when(
        col("n_points") + 2 * delta["n_points"] >= 0, pooled_moments(current, delta)
    )
    moments = joined.select("cluster_id", "measured_sse", inline(array(remaining)))
    updated = Centres.of_moments(moments, centres.dimension)
    return (
        updated
        if updated.table.filter(
            f"(sse >= {MIN_REMAINING_SCATTER_RATIO} * measured_sse) IS NOT true"
        ).isEmpty()
        else None
    )
