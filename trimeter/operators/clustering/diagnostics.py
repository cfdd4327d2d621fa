"""Clustering diagnostics: metrics per cluster, per cluster pair and for the worst-fitting points."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from trimeter.arguments import require_positive
from trimeter.functions.dates import utc_day
from trimeter.functions.numbers import NOISE_TOLERANCE, QUANTILE_ACCURACY
from trimeter.functions.vectors import squared_distance
from trimeter.operators.clustering.centres import Centres
from trimeter.operators.clustering.points import validate_points, select_cluster_members
from trimeter.operators.clustering.silhouette import (
    compute_exact_scores,
    exact_silhouette,
    score_points,
    silhouette_coefficient,
)
from trimeter.plans.ranking import top_n_per_group
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import KeyedSummary, outer_join_summaries

# Members within this relative tolerance of the minimum mean distance are all medoid candidates.
MEDOID_TOLERANCE = 1e-8


def silhouette_by_cluster(points: DataFrame) -> DataFrame:
    """Compute each cluster's mean, minimum and maximum exact silhouette, and its count of negative scores."""
    per_cluster = compute_exact_scores(points).groupBy("cluster_id")
    return per_cluster.agg(
        count("*").alias("n_points"),
        avg("silhouette").alias("mean_silhouette"),
        F.min("silhouette").alias("min_silhouette"),
        F.max("silhouette").alias("max_silhouette"),
        count_if(col("silhouette") < -NOISE_TOLERANCE).alias("n_negative"),
    )


def approx_silhouette_quantiles(
    points: DataFrame, percentiles: Iterable[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate silhouette percentiles per cluster with mergeable sketches, for silhouette plots at any scale."""
    percentiles = sorted(set(percentiles))
    if not percentiles or percentiles[0] < 0 or percentiles[-1] > 100:
        raise ValueError(f"percentiles must lie between 0 and 100, got {percentiles}")
    quantiles = percentile_approx(
        "silhouette",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    clusters = (
        compute_exact_scores(points)
        .groupBy("cluster_id")
        .agg(count("*").alias("n_points"), quantiles.alias("values"))
    )
    return clusters.select(
        "*", posexplode(lit(percentiles)).alias("index", "percentile")
    ).select(
        "cluster_id",
        "percentile",
        "n_points",
        get("values", "index").alias("silhouette"),
    )


def daily_silhouette(points: DataFrame) -> DataFrame:
    """Compute the exact silhouette separately for each UTC day of ``observed_at``, to monitor drift."""
    return exact_silhouette(
        points.withColumn("day", utc_day("observed_at")), by=["day"]
    )


def find_misplaced_points(points: DataFrame) -> DataFrame:
    """Return the points with a negative silhouette, each with the cluster it fits better."""
    misplaced = compute_exact_scores(points).filter(
        col("silhouette") < -NOISE_TOLERANCE
    )
    return misplaced.select(
        "point_id",
        "cluster_id",
        col("rival_id").alias("better_cluster_id"),
        "silhouette",
    )


def assign_unlabelled_points(points: DataFrame) -> DataFrame:
    """Assign each unlabelled point to its nearest cluster, with its silhouette as the confidence ``margin``."""
    points = validate_points(points)
    centres = Centres.of_members(points)
    unlabelled = points.filter(col("cluster_id").isNull()).select(
        "point_id", "features"
    )
    margin = silhouette_coefficient(col("a"), col("b")).alias("margin")
    return centres.compare(centres.assign(unlabelled)).select(
        "point_id", "cluster_id", "a", "b", margin
    )


def compute_centroid_distances(points: DataFrame) -> DataFrame:
    """Compute each point's squared distance ``sq_dist`` to the centroid of its own cluster."""
    members = select_cluster_members(points)
    return _with_own_centre_distance(members, Centres.of_members(members)).select(
        "point_id", "cluster_id", "sq_dist"
    )


def find_cluster_outliers(points: DataFrame, per_cluster: int = 10) -> DataFrame:
    """Return the top points of each cluster by mean intra-cluster distance ``a``, breaking ties by lowest id."""
    require_positive(per_cluster=per_cluster)
    members = select_cluster_members(points)
    distances = _with_own_centre_distance(members, Centres.of_members(members)).select(
        "point_id", "cluster_id", "a", (2 * col("offset")).alias("cluster_mean_a")
    )
    return top_n_per_group(
        distances, ["cluster_id"], [desc("a"), "point_id"], per_cluster
    ).drop("rank")


def profile_clusters(points: DataFrame) -> DataFrame:
    """Compute each cluster's size, ``centroid``, ``sse``, squared radius and medoid."""
    members = select_cluster_members(points)
    centres = Centres.of_members(members)
    distances = checkpoint(
        _with_own_centre_distance(members, centres).select(
            "point_id", "cluster_id", "sq_dist", "a"
        )
    )
    cluster_stats = distances.groupBy("cluster_id").agg(
        count("*").alias("n"),
        F.max("sq_dist").alias("max_sq_dist"),
        F.min("a").alias("least_a"),
    )
    medoids = (
        KeyedSummary(cluster_stats, ["cluster_id"], "n")
        .attach(distances)
        .filter(col("a") <= col("least_a") * (1 + MEDOID_TOLERANCE))
        .groupBy("cluster_id", "max_sq_dist")
        .agg(F.min("point_id").alias("medoid_id"))
    )
    return centres.attach(medoids).select(
        "cluster_id", "n_points", "centroid", "sse", "max_sq_dist", "medoid_id"
    )


def compute_cluster_pair_distances(points: DataFrame) -> DataFrame:
    """Compute the mean squared distance for each ordered pair of clusters.

    ``n_rival`` counts the points of the first cluster whose nearest other cluster is the second.
    """
    members = select_cluster_members(points)
    centres = Centres.of_members(members)
    other = col("target")
    distances = centres.beside_each(centres.table).select(
        "cluster_id",
        other["cluster_id"].alias("other_cluster_id"),
        (
            squared_distance("centroid", other["centroid"])
            + (col("offset") + other["offset"])
        ).alias("mean_sq_dist"),
    )
    nearest_counts = (
        score_points(members, centres)
        .filter(col("rival_id").isNotNull())
        .groupBy("cluster_id", col("rival_id").alias("other_cluster_id"))
        .agg(count("*").alias("n_rival"))
    )
    return outer_join_summaries(
        distances, nearest_counts, keys=["cluster_id", "other_cluster_id"]
    ).fillna(0, ["n_rival"])


def _with_own_centre_distance(members: DataFrame, centres: Centres) -> DataFrame:
    distances = centres.attach(members).withColumn(
        "sq_dist", squared_distance("features", "centroid")
    )
    return distances.withColumn("a", col("sq_dist") + col("offset"))
