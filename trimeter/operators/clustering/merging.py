"""Agglomerative merging of clusters. The merge order is computed from cluster moments, without reading the points."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from trimeter.operators.clustering.centres import Centres, compute_cluster_moments
from trimeter.operators.clustering.kernels import as_matrix
from trimeter.operators.clustering.points import (
    as_features,
    select_cluster_members,
    get_feature_dimension,
)
from trimeter.operators.clustering.silhouette import mean_silhouette, score_points
from trimeter.plans.scratch import working_tables
from trimeter.plans.shipping import ship_package
from trimeter.plans.skew import join_summary
from trimeter.plans.summaries import KeyedSummary


class Branch(NamedTuple):
    """Snapshot of a cluster before a merge: its ``Hierarchy`` index, moments, and number of original clusters."""

    index: int
    centroid: np.ndarray
    variance: float
    n_leaves: int


class Merge(NamedTuple):
    kept: Branch
    absorbed: Branch
    linkage: float


class Hierarchy:
    """Tracks cluster moments, indexed in label order, across merges. Memory is linear in the number of clusters."""

    def __init__(self, moments: pa.Table, dimension: int):
        moments = moments.sort_by("cluster_id")
        self.labels = moments["cluster_id"].combine_chunks()
        self.sizes = moments["n_points"].to_numpy().astype(float)
        self.centroids = as_matrix(moments["centroid"], dimension).T
        self.sse = moments["sse"].to_numpy().copy()
        self.n_leaves = np.ones(len(self.labels), dtype=int)
        self.alive = np.ones(len(self.labels), dtype=bool)

    def average_linkage(self, index: int) -> np.ndarray:
        """Return the mean squared distance between the points of cluster ``index`` and those of each other cluster."""
        variances = self.sse / self.sizes
        return self._squared_gaps(index) + (variances + variances[index])

    def ward_linkage(self, index: int) -> np.ndarray:
        """Return the increase in SSE from merging cluster ``index`` with each other cluster."""
        return (
            self._squared_gaps(index)
            * (self.sizes * self.sizes[index])
            / (self.sizes + self.sizes[index])
        )

    def merge_down_to(
        self, n_clusters: int, linkage: Callable[[int], np.ndarray]
    ) -> list[Merge]:
        """Merge the pair with the smallest ``linkage`` (ties: lowest indices) until ``n_clusters`` remain.

        Each cluster caches its nearest neighbour of higher index. Under both linkages a merged cluster is never closer
        to a third cluster than the closer of its parts, so only entries that point to either part are recomputed.
        """
        indices = np.arange(len(self.labels))
        neighbours = indices.copy()
        costs = np.full(len(indices), np.inf)
        is_stale, merges = self.alive.copy(), []
        while self.alive.sum() > n_clusters:
            for index in np.flatnonzero(is_stale):
                candidate_costs = np.where(
                    self.alive & (indices > index), linkage(index), np.inf
                )
                neighbours[index], costs[index] = (
                    candidate_costs.argmin(),
                    candidate_costs.min(),
                )
            kept = int(costs.argmin())
            absorbed = int(neighbours[kept])
            merges.append(
                Merge(self._branch(kept), self._branch(absorbed), float(costs[kept]))
            )
            self._absorb(kept, absorbed)
            costs[absorbed] = np.inf
            is_stale = self.alive & np.isin(neighbours, [kept, absorbed])
        return merges

    def _absorb(self, kept: int, absorbed: int) -> None:
        self.sse[kept] += self.sse[absorbed] + self.ward_linkage(kept)[absorbed]
        self.sizes[kept] += self.sizes[absorbed]
        self.n_leaves[kept] += self.n_leaves[absorbed]
        absorbed_fraction = self.sizes[absorbed] / self.sizes[kept]
        self.centroids[kept] += (
            self.centroids[absorbed] - self.centroids[kept]
        ) * absorbed_fraction
        self.alive[absorbed] = False

    def _branch(self, index: int) -> Branch:
        return Branch(
            index,
            self.centroids[index].copy(),
            self.sse[index] / self.sizes[index],
            self.n_leaves[index],
        )

    def _squared_gaps(self, index: int) -> np.ndarray:
        return np.square(self.centroids - self.centroids[index]).sum(axis=1)


def merge_closest_clusters(points: DataFrame) -> DataFrame:
    """Merge the two closest clusters until two remain, returning the exact ``silhouette`` after every ``step``.

    The linkage is the mean squared distance between their points, and the merged cluster keeps the smaller label.
    """
    members = select_cluster_members(points)
    moments = KeyedSummary(
        compute_cluster_moments(members),
        ["cluster_id"],
        "n_points",
        get_feature_dimension(members),
    )
    if moments.local is None:
        return _merge_iteratively(members, moments.table)
    return _merge_in_single_pass(
        members, Hierarchy(moments.local, get_feature_dimension(members))
    )


def _merge_in_single_pass(members: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Compute all merges from the moments, then score all steps in one pass without copying or shuffling points."""
    spark = members.sparkSession
    labels = hierarchy.labels
    n_points = hierarchy.sizes.sum()
    merges = hierarchy.merge_down_to(1, hierarchy.average_linkage)
    dimension = get_feature_dimension(members)
    reported_merges = merges[:-1]
    step_numbers = pa.array(range(1, len(reported_merges) + 1), pa.int32())
    ship_package(spark)

    def sum_partition_silhouettes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(step_numbers))
        for batch in batches:
            leaf_indices = pc.index_in(batch["cluster_id"], labels).to_numpy()
            totals += _silhouette_sums(
                as_matrix(batch["features"], dimension), leaf_indices, merges
            )
        yield pa.record_batch({"step": step_numbers, "total": totals})

    partial_sums = members.select("cluster_id", "features").mapInArrow(
        sum_partition_silhouettes, "step int, total double"
    )
    steps = {
        "step": step_numbers,
        "kept_cluster_id": pa.array(
            [labels[merge.kept.index] for merge in reported_merges], labels.type
        ),
        "absorbed_cluster_id": pa.array(
            [labels[merge.absorbed.index] for merge in reported_merges], labels.type
        ),
        "linkage": pa.array([merge.linkage for merge in reported_merges], pa.float64()),
        "n_clusters": pa.array(range(len(labels) - 1, 1, -1), pa.int64()),
    }
    silhouettes = partial_sums.groupBy("step").agg(
        (F.sum("total") / float(n_points)).alias("silhouette")
    )
    return spark.createDataFrame(pa.table(steps)).join(silhouettes, "step")


def _silhouette_sums(
    points: np.ndarray, leaf_indices: np.ndarray, merges: Sequence[Merge]
) -> np.ndarray:
    """Return the sum of the points' silhouettes after each merge except the last, which leaves a single cluster.

    The merges are undone in reverse order. The distance to a merged cluster is a weighted mean of the distances to its
    parts, so a split can only lower ``b``, and each step only needs the distances to the two parts.
    """
    # Put the leaves in dendrogram order, so each branch is a contiguous range starting at the leaf with its own index.
    positions = np.zeros(len(merges) + 1, dtype=int)
    for kept, absorbed, _ in reversed(merges):
        positions[absorbed.index] = positions[kept.index] + kept.n_leaves
    own_positions = positions[leaf_indices]
    a = np.zeros(len(leaf_indices))
    b = np.full(len(leaf_indices), np.inf)
    sums = []
    for merge in reversed(merges[1:]):
        for branch in (merge.kept, merge.absorbed):
            distances = (
                np.square(points - branch.centroid[:, None]).sum(axis=0)
                + branch.variance
            )
            is_own = (own_positions >= positions[branch.index]) & (
                own_positions < positions[branch.index] + branch.n_leaves
            )
            a = np.where(is_own, distances, a)
            b = np.where(is_own, b, np.minimum(b, distances))
        sums.append(
            np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=a != b).sum()
        )
    return np.array(sums[::-1])


def _merge_iteratively(members: DataFrame, moments: DataFrame) -> DataFrame:
    """Merge clusters too numerous to broadcast. Each step finds its pair with a Spark job and stores only moments."""
    spark = members.sparkSession
    dimension = get_feature_dimension(members)
    steps = []
    centres = Centres.of_moments(moments, dimension)
    label_mapping = moments.select(
        "cluster_id", "n_points", col("cluster_id").alias("home")
    )
    with working_tables(spark) as store:
        for step in range(1, moments.count() - 1):
            centroids = centres.table.select(
                "cluster_id", as_features("centroid", dimension), "offset"
            )
            pair = (
                col("b") + col("offset"),
                least("cluster_id", "rival_id"),
                greatest("cluster_id", "rival_id"),
            )
            linkage, kept, absorbed = (
                centres.compare(centroids).agg(F.min(struct(*pair))).first()[0]
            )
            centres = _merge_centre_pair(centres, kept, absorbed)
            label_mapping = store(
                label_mapping.withColumn(
                    "home", when(col("home") == absorbed, kept).otherwise(col("home"))
                )
            )
            joined = join_summary(members, label_mapping, ["cluster_id"], "n_points")
            relabelled = joined.withColumn("cluster_id", col("home"))
            _, n_clusters, silhouette = mean_silhouette(
                score_points(relabelled, centres)
            ).first()
            steps.append((step, kept, absorbed, linkage, n_clusters, silhouette))
    label_type = members.schema["cluster_id"].dataType.simpleString()
    pair_schema = f"kept_cluster_id {label_type}, absorbed_cluster_id {label_type}, linkage double"
    return spark.createDataFrame(
        steps, f"step int, {pair_schema}, n_clusters bigint, silhouette double"
    )


def _merge_centre_pair(centres: Centres, kept: object, absorbed: object) -> Centres:
    moments = centres.table.drop("weight", "offset")
    in_pair = col("cluster_id").isin(kept, absorbed)
    pair = Hierarchy(moments.filter(in_pair).toArrow(), centres.dimension)
    pair.merge_down_to(1, pair.average_linkage)
    row = [
        pair.labels[:1],
        [int(pair.sizes[0])],
        [pair.centroids[0].tolist()],
        pair.sse[:1],
    ]
    merged = moments.sparkSession.createDataFrame(pa.table(row, moments.columns))
    return Centres.of_moments(
        moments.filter(~in_pair).union(merged).hint("rebalance"), centres.dimension
    )
