"""Tests for DBSCAN clustering and the connected components algorithm it uses."""

import random

import numpy as np
import pytest

from tests.brute_force import POINTS_SCHEMA, make_blobs, to_point_rows
from tests.support import assert_same_rows, create_df, collect_rows, task_metrics
from trimeter.operators.clustering.density import run_dbscan
from trimeter.operators.clustering.points import usable_points
from trimeter.plans.components import connected_components
from trimeter.queries import clustering as queries
from trimeter.settings import temporarily
from trimeter.sources.points import read_clustering
from trimeter.sources.tables import load_table


def reference_dbscan(rows: list[tuple], radius: float, min_points: int) -> list[tuple]:
    ids, vectors = zip(*sorted(row[:2] for row in rows))
    x, y = np.array(vectors).T
    adjacency = np.hypot(x[:, None] - x, y[:, None] - y) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(ids), -1)
    for seed in np.flatnonzero(is_core):
        frontier, label = [seed] if labels[seed] < 0 else [], labels.max() + 1
        while len(frontier):
            labels[frontier] = label
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & is_core & (labels < 0)
            )
    min_core_labels = (
        min(labels[row & is_core].tolist(), default=None) for row in adjacency
    )
    return [
        (point_id, "core" if core else "noise" if label is None else "border", label)
        for point_id, core, label in zip(ids, is_core, min_core_labels)
    ]


def test_connected_components_handles_long_chain_and_hub_across_tasks(
    spark, large_scale_plans
):
    chain = random.Random(1).sample(range(-300, 300), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (chain[1], chain[0]),
    ]
    expected = [(node, min(chain)) for node in sorted(chain)[1:]]
    expected += [(node, 1000) for node in [*range(1001, 1300), 5000]]
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        assert_same_rows(
            connected_components(create_df(spark, edges, "one int, other int")),
            expected,
        )


def test_dbscan_matches_reference_near_radius_boundary(spark, large_scale_plans):
    blobs, _ = make_blobs([150, 80, 30], apart=4)
    # Two dense diagonals just over one radius apart, and a third connected to the first by a single bridge point.
    diagonal = np.linspace(20, 21, 40)[:, None] * [1, 1]
    lines = [
        diagonal,
        diagonal + [0.36, -0.36],
        diagonal + [-0.36, 0.36],
        diagonal[[17]] + [-0.35, 0.35],
    ]
    edge_cases = (
        [[-30, 0.0]] * 3
        + [[-30.5, -0.0]] * 2
        + [[1e300, 1]] * 4
        + [[-1e300, 1]] * 200
        + [[-1e-300, 9]]
    )
    vectors = np.random.default_rng(0).permutation(
        np.vstack([blobs, *lines, edge_cases])
    )
    rows = to_point_rows(vectors, np.zeros(len(vectors), int))
    expected = reference_dbscan(rows, 0.5, 5)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        run_dbscan(create_df(spark, rows, POINTS_SCHEMA), 0.5, 5).drop("features"),
        expected,
    )


def test_dbscan_skips_pairwise_comparison_of_already_connected_cells(spark, tmp_path):
    n_points = 5000
    rows = to_point_rows(
        np.random.default_rng(3).uniform(0, 4, (n_points, 2)), np.zeros(n_points, int)
    )
    with task_metrics(spark, tmp_path) as tasks:
        actual = collect_rows(
            run_dbscan(create_df(spark, rows, POINTS_SCHEMA), 0.5, 5).select(
                "role", "cluster_id"
            )
        )
    assert actual == [("core", 0)] * n_points
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in tasks) < 6 * n_points
    )


def test_dbscan_counts_duplicates_and_tolerates_null_vectors_and_ids(spark):
    # The cells of the first two vectors are connected only through the third, which is not the leftmost in its cell.
    vectors = [[0.01, 0.0], [0.7, 0.0], [0.24, 0.0], [5.0, 5.0]]
    rows = [(point_id, vector, 0) for point_id, vector in enumerate(vectors)] * 3 + [
        (9, [1.1, 0.0], 0)
    ]
    null_rows = [(10, None, 0), *[(None, [20.0, 20.0], 0), (None, [20.3, 20.0], 0)] * 5]
    result_df = run_dbscan(
        create_df(
            spark,
            rows + null_rows,
            "point_id long, features array<double>, cluster_id int",
        ),
        0.5,
        4,
    )
    rows_with_id = collect_rows(
        result_df.filter("point_id IS NOT NULL").drop("features")
    )
    assert sorted(row[:2] for row in rows_with_id) == [
        row[:2] for row in reference_dbscan(rows, 0.5, 4)
    ]
    assert len({label for point_id, _, label in rows_with_id if point_id != 3}) == 1


def test_job_matches_brute_force_and_writes_clustering(spark, medium_dir, tmp_path):
    rows = collect_rows(usable_points(load_table(spark, medium_dir, "map_points"), 2))
    expected = reference_dbscan(rows, queries.DBSCAN_RADIUS, queries.DBSCAN_MIN_POINTS)
    assert_same_rows(
        queries.density_clusters(spark, medium_dir, str(tmp_path)), expected
    )
    clustered = [
        (row[1], label)
        for row, (_, _, label) in zip(sorted(rows), expected)
        if label is not None
    ]
    assert sorted(
        collect_rows(read_clustering(spark, f"{tmp_path}/lines").drop("point_id"))
    ) == sorted(clustered)


def test_job_can_be_rerun_with_same_output_dir(spark, empty_dir, awkward_dir, tmp_path):
    queries.density_clusters(spark, empty_dir, str(tmp_path))
    clustered_df = queries.density_clusters(spark, awkward_dir, str(tmp_path)).filter(
        "density_cluster_id IS NOT NULL"
    )
    assert (
        read_clustering(spark, f"{tmp_path}/lines").count() == clustered_df.count() > 0
    )


def test_job_handles_empty_input_and_rejects_invalid_radius(spark, empty_dir):
    assert queries.density_clusters(spark, empty_dir).collect() == []
    with pytest.raises(ValueError, match="radius"):
        queries.density_clusters(spark, empty_dir, radius=0)
