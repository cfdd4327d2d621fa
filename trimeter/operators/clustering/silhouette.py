"""Silhouette scores for a clustering, computed exactly or estimated from a stratified sample.

``a`` is a point's distance to its own cluster and ``b`` is its distance to the nearest other cluster. Its silhouette
is (b - a) / max(a, b): 0 if the two are equal, and null if there is no other cluster.

The exact distance to a cluster is the mean over its members. The estimate sums over the cluster's sample and
divides by the *expected* sample size min(t, cluster size), so distances to an undersampled cluster are
underestimated, and the distance to a cluster with an empty sample is 0.
"""

import time
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from trimeter.arguments import require_positive
from trimeter.functions.draws import DEFAULT_SEED, RandomDraw, portable_draw
from trimeter.functions.vectors import squared_distance
from trimeter.operators.clustering.centres import Centres
from trimeter.operators.clustering.points import (
    select_cluster_members,
    get_feature_dimension,
)
from trimeter.operators.clustering.sampling import count_members, draw_samples
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import outer_join_summaries


def silhouette_coefficient(a: Column, b: Column) -> Column:
    """Compute a point's silhouette from ``a`` and ``b``, or null if either is null."""
    return when(a == b, 0.0).otherwise(try_divide(b - a, greatest(a, b)))


def score_points(points: DataFrame, centres: Centres) -> DataFrame:
    """Return the labelled points with ``a``, ``b``, ``rival_id`` (the nearest other cluster) and ``silhouette``."""
    distances = centres.compare(select_cluster_members(points, centres.by))
    return distances.withColumn(
        "silhouette", silhouette_coefficient(col("a"), col("b"))
    )


def mean_silhouette(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate scored points into ``n_points``, ``n_clusters`` and mean ``silhouette``; large clusters weigh more."""
    return scored.groupBy(*by).agg(
        count("*").alias("n_points"),
        count_distinct("cluster_id").alias("n_clusters"),
        avg("silhouette").alias("silhouette"),
    )


def compute_exact_scores(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``score_points`` with centres computed from all cluster members."""
    members = select_cluster_members(points, by)
    return score_points(members, Centres.of_members(members, by))


def exact_silhouette_points(points: DataFrame) -> DataFrame:
    """Compute each point's exact ``a``, ``b`` and ``silhouette``. A point in a singleton cluster has ``a`` = 0."""
    return compute_exact_scores(points).drop("features", "rival_id")


def exact_silhouette(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points``, ``n_clusters`` and the exact mean ``silhouette`` in two scans, without shuffling points."""
    return mean_silhouette(compute_exact_scores(points, by), by)


def cluster_distance_sums(
    points: DataFrame, sample: DataFrame | None = None, t: int | None = None
) -> DataFrame:
    """Compute ``dist_sum``, the sum of each point's distances to the sampled points of each ``target_cluster_id``.

    ``sample`` defaults to ``stratified_sample(points, t)``, as in ``cluster_mean_distances`` and ``cohesion_separation``.
    """
    distances = cluster_mean_distances(points, sample, t if sample is None else 1)
    return distances.select("point_id", "target_cluster_id", "dist_sum")


def cluster_mean_distances(
    points: DataFrame, sample: DataFrame | None = None, t: int | None = None
) -> DataFrame:
    """Divide ``cluster_distance_sums`` by the expected sample size and by the actual sample size (null if it is 0)."""
    members = select_cluster_members(points)
    target = col("target")
    dist_sum = (
        target["n_points"] * squared_distance("features", target["centroid"])
        + target["sse"]
    )
    return (
        _estimate_centres(members, t, sample=sample)
        .beside_each(members)
        .withColumn("dist_sum", dist_sum)
        .select(
            "point_id",
            target["cluster_id"].alias("target_cluster_id"),
            "dist_sum",
            (col("dist_sum") / least(lit(t), target["cluster_size"])).alias(
                "mean_dist_expected"
            ),
            try_divide("dist_sum", target["n_points"]).alias("mean_dist_drawn"),
        )
    )


def cohesion_separation(
    points: DataFrame, sample: DataFrame | None = None, t: int | None = None
) -> DataFrame:
    """Compute each point's cohesion ``a`` and separation ``b`` against a sample.

    With ``t``, sums are divided by the expected sample size. Without it they are divided by the actual sample size,
    and clusters with an empty sample are excluded.
    """
    members = select_cluster_members(points)
    if t is None and sample is not None:
        centres = Centres.of_members(
            select_cluster_members(sample, dimension=get_feature_dimension(members))
        )
    else:
        centres = _estimate_centres(members, t, sample=sample)
    return centres.compare(members).drop("features", "rival_id")


def approx_silhouette_points(
    points: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    draw: RandomDraw = portable_draw,
) -> DataFrame:
    """Estimate each point's ``a``, ``b`` and ``silhouette`` against ``stratified_sample(points, t, seed)``."""
    members = select_cluster_members(points)
    return score_points(members, _estimate_centres(members, t, seed, draw)).drop(
        "features", "rival_id"
    )


def approx_silhouette(
    points: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    draw: RandomDraw = portable_draw,
) -> DataFrame:
    """Return ``n_points``, ``n_clusters``, ``n_sampled`` and the mean estimated ``silhouette`` over all points."""
    members = select_cluster_members(points)
    centres = _estimate_centres(members, t, seed, draw)
    n_sampled = (
        centres.table.agg(zeroifnull(F.sum("n_points"))).scalar().alias("n_sampled")
    )
    return mean_silhouette(score_points(members, centres)).select(
        "n_points", "n_clusters", n_sampled, "silhouette"
    )


def silhouette_report(
    points: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    timed: bool = False,
    draw: RandomDraw = portable_draw,
) -> DataFrame:
    """Return one row with the estimate for all points (``approx_silh_full``) and its sample's ``exact_silh_sample``.

    With ``timed``, both are computed eagerly, and ``approx_ms`` and ``exact_ms`` report the elapsed time of each,
    excluding sampling.
    """
    require_positive(t=t)
    members = select_cluster_members(points)
    sizes = count_members(members)
    sample = checkpoint(
        draw_samples(members, sizes, [t], [seed], draw).select(*members.columns)
    )

    def compute_approx() -> DataFrame:
        scored = score_points(members, Centres.of_sample(sample, sizes.table, t))
        return scored.agg(
            count("*").alias("n_points"), avg("silhouette").alias("approx_silh_full")
        )

    def compute_exact() -> DataFrame:
        return compute_exact_scores(sample).agg(
            count("*").alias("n_sampled"), avg("silhouette").alias("exact_silh_sample")
        )

    columns = ["n_points", "n_sampled", "approx_silh_full", "exact_silh_sample"]
    if not timed:
        return outer_join_summaries(compute_approx(), compute_exact()).select(*columns)
    metrics = pa.table(
        {
            **_run_timed(compute_approx, "approx_ms"),
            **_run_timed(compute_exact, "exact_ms"),
        }
    )
    return points.sparkSession.createDataFrame(metrics).select(
        *columns, "approx_ms", "exact_ms"
    )


def _estimate_centres(
    members: DataFrame,
    t: int | None,
    seed: int = DEFAULT_SEED,
    draw: RandomDraw = portable_draw,
    sample: DataFrame | None = None,
) -> Centres:
    require_positive(t=t)
    sizes = count_members(members)
    if sample is None:
        sample = draw_samples(members, sizes, [t], [seed], draw)
    return Centres.of_sample(
        select_cluster_members(sample, dimension=get_feature_dimension(members)),
        sizes.table,
        t,
    )


def _run_timed(
    query_fn: Callable[[], DataFrame], elapsed_col: str
) -> dict[str, pa.Array]:
    """Run a single-row query and return its columns, plus the elapsed milliseconds as ``elapsed_col``."""
    start_time = time.perf_counter()
    row = query_fn().toArrow()
    elapsed_ms = round((time.perf_counter() - start_time) * 1000)
    return {
        **dict(zip(row.column_names, row.columns)),
        elapsed_col: pa.array([elapsed_ms]),
    }
