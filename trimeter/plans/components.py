"""Distributed connected components for graphs too large for a single machine.

Each iteration reconnects every edge to the smallest known neighbour of its smaller endpoint (the large-star step of
Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), then merges the edges within each partition. The
edge count never increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from trimeter.plans.scratch import materialize, working_tables
from trimeter.plans.shipping import ship_package
from trimeter.plans.skew import skew_aware_join
from trimeter.settings import ROWS_PER_SALT_BUCKET

# An edge is only two integers, so a task can merge this many salt buckets' worth of edges at a time.
SLICES_PER_MERGE = 50

FOREST_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null integer columns. Edge direction, duplicates and self-loops are ignored.
    """
    spark = edges.sparkSession
    ship_package(spark)
    edges_per_merge = SLICES_PER_MERGE * ROWS_PER_SALT_BUCKET.of(spark)
    endpoints = [col(name).cast("long") for name in edges.columns]
    with working_tables(spark) as materializer:
        forest = materializer(
            edges.select(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
            ).distinct()
        )
        num_partitions = forest.count() // edges_per_merge + 1
        while True:
            forest = materializer(
                _merge_links_per_partition(forest, num_partitions, edges_per_merge)
            )
            if _is_star_forest(forest):
                return materialize(forest, "components")
            min_neighbours = (
                forest.groupBy("node").agg(F.min("root")).toDF("root", "lower")
            )
            joined = skew_aware_join(forest, min_neighbours, ["root"], "left")
            forest = joined.select("node", coalesce("lower", "root").alias("root"))


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a minimal equivalent set: one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = union_components(
        np.arange(len(nodes)), node_indices[: len(left)], node_indices[len(left) :]
    )
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a copy of ``roots`` updated with the new edges. ``roots[i]`` is the smallest node in node i's component."""
    roots = roots.copy()
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _merge_links_per_partition(
    edges: DataFrame, num_partitions: int, edges_per_merge: int
) -> DataFrame:
    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = roots = np.empty(0, np.int64)
        for batch in batches:
            nodes = np.concatenate([nodes, batch["node"]])
            roots = np.concatenate([roots, batch["root"]])
            if len(nodes) > edges_per_merge:
                nodes, roots = build_star_forest(nodes, roots)
                yield pa.record_batch({"node": nodes[:-1], "root": roots[:-1]})
                # Carry over the largest node, which may have more edges in the next batch.
                nodes, roots = nodes[-1:], roots[-1:]
        nodes, roots = build_star_forest(nodes, roots)
        yield pa.record_batch({"node": nodes, "root": roots})

    # Also merge before the shuffle, so that a high-degree node contributes only one edge per task.
    repartitioned = edges.mapInArrow(merge_batches, FOREST_SCHEMA).repartition(
        num_partitions, "node"
    )
    return repartitioned.sortWithinPartitions("node", "root").mapInArrow(
        merge_batches, FOREST_SCHEMA
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_below)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_below) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
