"""K-means clustering of the feature vectors, for one value of k or many at once.

The points are first split into several times as many fine clusters as requested, around seeds sampled with a bias
towards distant points (as in k-means||, Bahmani et al. 2012). Merging those by Ward linkage gives good initial
centres for every k at once, after which a few Lloyd iterations, shared by all k, are enough. Trying eleven values
of k therefore takes as many passes over the points as trying one.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, log1p, row_number

from trimeter.arguments import normalize_positive_ints, require_positive
from trimeter.functions.draws import DEFAULT_SEED, fine_draw
from trimeter.operators.clustering.centres import Centres, compute_cluster_moments
from trimeter.operators.clustering.merging import Hierarchy
from trimeter.operators.clustering.points import as_features, validate_points
from trimeter.operators.clustering.refine import run_lloyd_iterations
from trimeter.operators.clustering.sampling import (
    count_members,
    explode_parameter_values,
)
from trimeter.operators.clustering.silhouette import exact_silhouette
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import KeyedSummary

SEEDING_PASSES = 3
SEEDS_PER_CLUSTER_AND_PASS = 2

INITIAL_CENTRES_SCHEMA = pa.schema(
    {
        "k": pa.int32(),
        "cluster_id": pa.int32(),
        "n_points": pa.int64(),
        "centroid": pa.list_(pa.float64()),
    }
)


class ClusterCountChoice(NamedTuple):
    """The result of ``choose_cluster_count``."""

    points: DataFrame
    """Each point's ``cluster_id`` in the best clustering, with that clustering's ``k`` and ``silhouette``."""
    scores: DataFrame
    """The exact ``silhouette`` for every ``k`` tried."""


def fit_kmeans(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, iterations: int = 3
) -> DataFrame:
    """Fit k-means and return the points with their ``cluster_id``. Labels are exactly 0..m-1, where m <= ``k``."""
    require_positive(k=k, iterations=iterations)
    vectors = checkpoint(validate_points(points).select("point_id", "features"))
    vectors_per_k = explode_parameter_values(vectors, "k", [k])
    labelled = run_lloyd_iterations(
        vectors_per_k, _initialize_centres(vectors, [k], seed), iterations
    ).assign(vectors_per_k)
    # The unpartitioned window covers at most k rows. Renumber because an empty cluster would leave a gap in the labels.
    label = row_number().over(Window.orderBy("cluster_id")) - 1
    label_mapping = count_members(labelled).table.withColumn("label", label)
    relabelled = KeyedSummary(label_mapping, ["cluster_id"], "cluster_size").attach(
        labelled
    )
    return relabelled.select("point_id", "features", col("label").alias("cluster_id"))


def choose_cluster_count(
    points: DataFrame,
    k_values: Iterable[int],
    seed: int = DEFAULT_SEED,
    iterations: int = 3,
) -> ClusterCountChoice:
    """Fit k-means for each k and select the clustering with the highest exact silhouette (ties: lowest k)."""
    require_positive(iterations=iterations)
    k_values = normalize_positive_ints("k", k_values)
    vectors = checkpoint(validate_points(points).select("point_id", "features"))
    vectors_per_k = explode_parameter_values(vectors, "k", k_values)
    centres = run_lloyd_iterations(
        vectors_per_k, _initialize_centres(vectors, k_values, seed), iterations
    )
    scores = checkpoint(exact_silhouette(centres.assign(vectors_per_k), by=["k"]))
    best = (
        scores.orderBy(desc_nulls_last("silhouette"), "k")
        .select("k", "silhouette")
        .first()
    )
    k, silhouette = best or (k_values[0], None)
    labelled = centres.assign(vectors.withColumn("k", lit(k)))
    return ClusterCountChoice(
        labelled.withColumn("silhouette", lit(silhouette).cast("double")), scores
    )


def _initialize_centres(
    vectors: DataFrame, k_values: Sequence[int], seed: int
) -> Centres:
    seed_centres = _sample_seed_centres(
        vectors, SEEDS_PER_CLUSTER_AND_PASS * max(k_values), seed
    )
    # Safe to collect: one row per seed, so at most six per requested cluster, regardless of the number of points.
    hierarchy = Hierarchy(
        compute_cluster_moments(seed_centres.assign(vectors)).toArrow(),
        seed_centres.dimension,
    )
    return Centres.at_centroids(
        vectors.sparkSession.createDataFrame(_merge_fine_clusters(hierarchy, k_values)),
        seed_centres.dimension,
        ["k"],
    )


def _merge_fine_clusters(hierarchy: Hierarchy, k_values: Sequence[int]) -> pa.Table:
    """For each k, merge the fine clusters down to k and return the resulting centroids."""
    rows = []
    for k in sorted(k_values, reverse=True):
        hierarchy.merge_down_to(k, hierarchy.ward_linkage)
        clusters = zip(
            hierarchy.sizes[hierarchy.alive].astype(int),
            hierarchy.centroids[hierarchy.alive],
        )
        rows += [
            dict(zip(INITIAL_CENTRES_SCHEMA.names, (k, label, *cluster)))
            for label, cluster in enumerate(clusters)
        ]
    return pa.Table.from_pylist(rows, INITIAL_CENTRES_SCHEMA)


def _sample_seed_centres(vectors: DataFrame, seeds_per_pass: int, seed: int) -> Centres:
    """Sample seeds uniformly in the first pass, then weighted by squared distance to the nearest earlier seed."""
    candidates = vectors.withColumn("b", lit(1.0))
    selected = vectors.limit(0)
    for pass_index in range(SEEDING_PASSES):
        # Weighted sampling without replacement: take the rows with the smallest exponential draw divided by weight.
        exp_draw = -log1p(
            -fine_draw(col("point_id"), seed * SEEDING_PASSES + pass_index)
        )
        sampled = (
            candidates.filter(col("b") > 0)
            .orderBy(exp_draw / col("b"), "point_id")
            .limit(seeds_per_pass)
        )
        seed_centres = Centres.at_points(
            selected.union(sampled.select(*vectors.columns))
        )
        selected = seed_centres.table.select(
            col("cluster_id").alias("point_id"),
            as_features("centroid", seed_centres.dimension),
        )
        candidates = seed_centres.compare(vectors, own=None)
    return seed_centres
