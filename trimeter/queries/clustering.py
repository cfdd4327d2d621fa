"""Queries on ``point_lines``, ``map_points``, ``feature_points``, ``embeddings`` and the clustering runs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trimeter.functions.draws import fine_draw, fine_portable_draw
from trimeter.incremental.labels import CurrentLabels
from trimeter.incremental.loads import apply_monthly_loads
from trimeter.jobs.audits import run_label_audit_job, run_label_history_job
from trimeter.jobs.ingest import check_clustering, load_clustering
from trimeter.jobs.models import (
    run_cluster_count_job,
    run_clustering_job,
    run_comparison_job,
    run_density_job,
)
from trimeter.jobs.silhouette import run_silhouette_experiments, run_silhouette_job
from trimeter.operators.clustering import (
    diagnostics,
    euclidean,
    merging,
    refine,
    runs,
    sampling,
    silhouette,
    studies,
)
from trimeter.operators.clustering.history import (
    build_label_versions,
    monthly_silhouettes,
)
from trimeter.operators.clustering.points import usable_points
from trimeter.operators.clustering.scatter import scatter_rollup
from trimeter.plans.partitions import repartition_small_input
from trimeter.queries.inputs import resolve_output_dir, replay_as_stream
from trimeter.sources.tables import load_table, table_path
from trimeter.streaming.clusters import (
    StreamingClusterProfiles,
    StreamingClusterSample,
    StreamingPointScores,
)
from trimeter.streaming.drift import StreamingDriftAlarms

MAP_DIMENSION = 2
FEATURE_DIMENSION = 24
EMBEDDING_DIMENSION = 64

# The number of clusters in `point_lines`, and the default expected sample size per cluster.
K = 3
T = 20

# A map point is a DBSCAN core point if at least this many points lie within this radius.
DBSCAN_MIN_POINTS = 5
DBSCAN_RADIUS = 0.00505

MEMBERSHIP_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _load_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_points(load_table(spark, data_dir, "map_points"), MAP_DIMENSION)


def _load_repartitioned_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map points, repartitioning small inputs for queries that compute many distances per point."""
    return repartition_small_input(_load_map_points(spark, data_dir), "point_id")


def _load_feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_points(
        load_table(spark, data_dir, "feature_points"), FEATURE_DIMENSION
    )


def silhouette_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw clustering lines, then estimate the overall silhouette and compute the sample's exact silhouette."""
    path = table_path(data_dir, "point_lines")
    return run_silhouette_job(
        spark, path, K, T, resolve_output_dir(spark, output), MAP_DIMENSION
    ).result


def read_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw clustering lines into a typed table of points."""
    return load_clustering(
        spark,
        table_path(data_dir, "point_lines"),
        K,
        resolve_output_dir(spark, output),
        MAP_DIMENSION,
    )


def rejected_point_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that are not valid labelled points, with the rejection reason."""
    return check_clustering(
        spark,
        table_path(data_dir, "point_lines"),
        K,
        resolve_output_dir(spark, output),
        MAP_DIMENSION,
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of each cluster of map points."""
    return sampling.cluster_sizes(_load_map_points(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 20 feature points per cluster."""
    return sampling.stratified_sample(
        _load_feature_points(spark, data_dir), T, draw=fine_portable_draw
    )


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual sample size of each cluster for t = 1 and t = 20."""
    return sampling.sample_sizes(_load_feature_points(spark, data_dir), [1, T])


def nearest_sample_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature point's nearest neighbour in the sample."""
    return sampling.find_nearest_sample_point(_load_feature_points(spark, data_dir), T)


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature point's squared distance to its cluster centroid."""
    return diagnostics.compute_centroid_distances(_load_feature_points(spark, data_dir))


def cluster_distance_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distances from each map point to each cluster's sampled points."""
    return silhouette.cluster_distance_sums(
        _load_repartitioned_map_points(spark, data_dir), t=T
    )


def cluster_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean distance from each map point to each cluster's sampled points."""
    return silhouette.cluster_mean_distances(
        _load_repartitioned_map_points(spark, data_dir), t=T
    )


def cohesion_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature point's mean distance to its own cluster and to the nearest other cluster."""
    return silhouette.cohesion_separation(_load_feature_points(spark, data_dir), t=T)


def approx_silhouette_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each map point's silhouette from the sample."""
    return silhouette.approx_silhouette_points(_load_map_points(spark, data_dir), T)


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette of the map points from about 2,000 points per cluster."""
    return silhouette.approx_silhouette(
        _load_map_points(spark, data_dir), t=2000, draw=fine_draw
    )


def exact_silhouette_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map point's exact silhouette."""
    return silhouette.exact_silhouette_points(_load_map_points(spark, data_dir))


def exact_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette of the feature points."""
    return silhouette.exact_silhouette(_load_feature_points(spark, data_dir))


def silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated silhouette of all map points and the exact silhouette of the sample used."""
    return silhouette.silhouette_report(_load_map_points(spark, data_dir), T)


def embedding_silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated silhouette of all labelled embeddings and the exact silhouette of the sample used."""
    embeddings = load_table(spark, data_dir, "embeddings")
    points = embeddings.withColumnsRenamed(
        {"vec_id": "point_id", "embedding": "features", "label": "cluster_id"}
    )
    return silhouette.silhouette_report(usable_points(points, EMBEDDING_DIMENSION), T)


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette of the map points using Euclidean rather than squared distance."""
    return euclidean.approx_euclidean_silhouette(
        _load_repartitioned_map_points(spark, data_dir)
    )


def silhouette_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the estimate against the exact silhouette at increasing sample sizes."""
    return studies.silhouette_accuracy_sweep(
        _load_feature_points(spark, data_dir), [1, 20, 40, 200, 1000]
    )


def silhouette_seed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the silhouette estimate varies across ten sampling seeds."""
    return studies.silhouette_seed_spread(
        _load_repartitioned_map_points(spark, data_dir), T, seeds=range(1, 11)
    )


def silhouette_experiment_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the estimated overall and exact sample silhouettes for each clustering run at three sample sizes."""
    points = _load_map_points(spark, data_dir)
    label_log = load_table(spark, data_dir, "run_labels")
    return run_silhouette_experiments(
        points, label_log, [20, 40, 1000], resolve_output_dir(spark, output)
    )


def validate_clustering_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each clustering run's labels and feature vectors before scoring."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("clustering_runs", "map_points", "run_labels")
    )
    return runs.validate_clustering_runs(*tables, MAP_DIMENSION)


def rank_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clustering runs by their exact silhouette."""
    clustering_runs = load_table(spark, data_dir, "clustering_runs")
    label_log = load_table(spark, data_dir, "run_labels")
    return runs.rank_clusterings(
        clustering_runs, _load_map_points(spark, data_dir), label_log
    )


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette statistics for each cluster of feature points."""
    return diagnostics.silhouette_by_cluster(_load_feature_points(spark, data_dir))


def approx_silhouette_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five silhouette percentiles for each cluster of map points."""
    return diagnostics.approx_silhouette_quantiles(_load_map_points(spark, data_dir))


def daily_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette of the map points separately for each day."""
    return diagnostics.daily_silhouette(_load_map_points(spark, data_dir))


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature points that fit another cluster better than their own."""
    return diagnostics.find_misplaced_points(_load_feature_points(spark, data_dir))


def assign_unlabelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled feature point to its nearest cluster."""
    return diagnostics.assign_unlabelled_points(_load_feature_points(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, centroid, scatter and medoid of each cluster of feature points."""
    return diagnostics.profile_clusters(_load_feature_points(spark, data_dir))


def cluster_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between clusters of feature points to identify poorly separated clusters."""
    return diagnostics.compute_cluster_pair_distances(
        _load_feature_points(spark, data_dir)
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten map points per cluster with the largest mean intra-cluster distance."""
    return diagnostics.find_cluster_outliers(
        _load_map_points(spark, data_dir), per_cluster=10
    )


def cluster_scatter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the within-cluster and between-cluster scatter of the map points by day, by month and overall."""
    return scatter_rollup(_load_map_points(spark, data_dir))


def refine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the map points' labels with up to ten k-means iterations."""
    return refine.refine_clusters(
        _load_repartitioned_map_points(spark, data_dir), max_iterations=10
    )


def trim_misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim misplaced map points from their clusters."""
    return refine.trim_misplaced_points(_load_map_points(spark, data_dir))


def merge_closest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively merge the two closest clusters of map points, reporting the silhouette at each step."""
    return merging.merge_closest_clusters(_load_map_points(spark, data_dir))


def learn_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the feature points with k-means into at most 40 clusters."""
    assignments = run_clustering_job(
        _load_feature_points(spark, data_dir), 40, resolve_output_dir(spark, output)
    )
    return assignments.select("point_id", col("cluster_id").alias("learned_cluster_id"))


def choose_cluster_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the map points for each k from 2 to 12 and return the clustering with the highest silhouette."""
    best_clustering = run_cluster_count_job(
        _load_repartitioned_map_points(spark, data_dir),
        range(2, 13),
        resolve_output_dir(spark, output),
    )
    return best_clustering.select(
        "point_id", col("cluster_id").alias("learned_cluster_id"), "k", "silhouette"
    )


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = DBSCAN_RADIUS,
    min_points: int = DBSCAN_MIN_POINTS,
) -> DataFrame:
    """Cluster the map points with DBSCAN and flag noise points."""
    assignments = run_density_job(
        _load_map_points(spark, data_dir),
        radius,
        min_points,
        resolve_output_dir(spark, output),
    )
    return assignments.select(
        "point_id", "role", col("cluster_id").alias("density_cluster_id")
    )


def compare_clusterings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the agreement between each pair of clustering runs on the points labelled by both."""
    return run_comparison_job(
        load_table(spark, data_dir, "run_labels"), resolve_output_dir(spark, output)
    )


def labels_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_run: int | None = None,
) -> DataFrame:
    """As-of join each label log entry to the label from a baseline run (the first run by default)."""
    path = table_path(data_dir, "run_labels")
    return run_label_audit_job(
        spark, path, resolve_output_dir(spark, output), baseline_run
    ).result


def label_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_run: int | None = None,
) -> DataFrame:
    """Join each run's label history to that of a baseline run (the first by default) on overlapping periods."""
    path = table_path(data_dir, "run_labels")
    return run_label_history_job(
        spark, path, resolve_output_dir(spark, output), baseline_run
    ).result


def monthly_run_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette of each clustering run using its labels as of each month end."""
    return monthly_silhouettes(
        _load_map_points(spark, data_dir),
        build_label_versions(load_table(spark, data_dir, "run_labels")),
    )


def apply_label_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current label per run and point through monthly incremental loads."""
    table = CurrentLabels(spark, resolve_output_dir(spark, output))
    return apply_monthly_loads(
        table, load_table(spark, data_dir, "run_labels"), "labelled_at"
    )


def stream_cluster_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each cluster's size, centroid and cohesion over a stream of map points."""
    table = StreamingClusterProfiles(
        spark, resolve_output_dir(spark, output), MAP_DIMENSION
    )
    x = col("centroid")[0].alias("centre_x")
    y = col("centroid")[1].alias("centre_y")
    profiles = replay_as_stream(table, data_dir, "map_points")
    return profiles.select(
        "cluster_id", "n_points", x, y, "cohesion", "last_observed_at"
    )


def stream_cluster_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a uniform sample of 20 points per cluster over a stream of map points."""
    return replay_as_stream(
        StreamingClusterSample(
            spark, resolve_output_dir(spark, output), MAP_DIMENSION, T
        ),
        data_dir,
        "map_points",
    )


def stream_score_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming map point against the clusters of points observed before April 2025."""
    is_member = col("observed_at") < lit(MEMBERSHIP_CUTOFF)
    members = _load_map_points(spark, data_dir).filter(is_member)
    table = StreamingPointScores(
        spark, resolve_output_dir(spark, output), members, skip=is_member
    )
    return replay_as_stream(table, data_dir, "map_points")


def stream_cluster_drift_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each day on which a cluster's centroid drifts in a stream of map points."""
    return replay_as_stream(
        StreamingDriftAlarms(spark, resolve_output_dir(spark, output), MAP_DIMENSION),
        data_dir,
        "map_points",
    )
