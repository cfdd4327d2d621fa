"""Approximate silhouette for unsquared Euclidean distance, which has no exact per-cluster summary."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from trimeter.arguments import require_positive
from trimeter.functions.draws import DEFAULT_SEED, fine_draw
from trimeter.functions.vectors import squared_distance
from trimeter.operators.clustering.centres import Centres
from trimeter.operators.clustering.kernels import compute_sample_distances
from trimeter.operators.clustering.points import (
    select_cluster_members,
    get_feature_dimension,
)
from trimeter.operators.clustering.silhouette import (
    mean_silhouette,
    silhouette_coefficient,
)
from trimeter.plans.blocks import apply_kernel_in_blocks
from trimeter.plans.summaries import KeyedSummary

_DISTANCE_SCHEMA = StructType().add("a", DoubleType()).add("b", DoubleType())
_SCORED_COLUMNS = ["cluster_id", *_DISTANCE_SCHEMA.names]


def approx_euclidean_silhouette(
    points: DataFrame, t: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``n_points``, ``n_clusters`` and the mean silhouette of all points, using about ``t`` samples per cluster.

    The result is exact if no cluster has more than ``t`` points; otherwise the error decreases as 1 / sqrt(t).
    """
    require_positive(t=t)
    members = select_cluster_members(points)
    dimension = get_feature_dimension(members)
    samples = KeyedSummary(
        _draw_importance_samples(members, t, seed),
        ["target"],
        "n_points",
        t * (dimension + 1),
    )

    def compute_distances(
        batch: pa.RecordBatch, blocks: Iterable[pa.Table]
    ) -> list[pa.Array]:
        return compute_sample_distances(
            blocks, batch["features"], batch["cluster_id"], dimension
        )

    if (local := samples.local) is None:
        distances = apply_kernel_in_blocks(
            members,
            samples.table,
            [],
            "target",
            dimension,
            compute_distances,
            _DISTANCE_SCHEMA,
        )
    else:
        distances = members.select("cluster_id", "features").mapInArrow(
            lambda batches: (
                pa.record_batch(
                    [batch[0], *compute_distances(batch, [local])], _SCORED_COLUMNS
                )
                for batch in batches
            ),
            StructType([members.schema["cluster_id"], *_DISTANCE_SCHEMA]),
        )
    return mean_silhouette(
        distances.withColumn("silhouette", silhouette_coefficient(col("a"), col("b")))
    )


def _draw_importance_samples(members: DataFrame, t: int, seed: int) -> DataFrame:
    """Sample each cluster half uniformly and half in proportion to squared distance from the centroid.

    Distant points are oversampled because they affect the mean distance most. This is the lightweight coreset of
    Bachem, Lucic and Krause (2018); the inverse-probability ``weight`` corrects the sampling bias.
    """
    uniform_prob = 1 / col("n_points")
    distance_prob = coalesce(
        try_divide(squared_distance("features", "centroid"), "sse"), uniform_prob
    )
    probability = when(col("n_points") <= t, 1.0).otherwise(
        least(t * (uniform_prob + distance_prob) / 2, lit(1.0))
    )
    sampled = (
        Centres.of_members(members)
        .attach(members)
        .filter(fine_draw(col("point_id"), seed) < probability)
    )
    # Each list holds about t points, however large the cluster is.
    sample_list = collect_list(struct("features", (1 / probability).alias("weight")))
    per_cluster = sampled.groupBy(col("cluster_id").alias("target"), "n_points")
    return per_cluster.agg(
        sample_list["features"].alias("vectors"), sample_list["weight"].alias("weights")
    )
