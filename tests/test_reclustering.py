"""Tests for trimming misplaced points, merging clusters and fitting k-means."""

import itertools

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import POINTS_SCHEMA, make_blobs, to_point_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    create_df,
    parametrize_tables,
    get_physical_plan,
    collect_rows,
)
from trimeter.operators.clustering.learning import choose_cluster_count, fit_kmeans
from trimeter.operators.clustering.merging import merge_closest_clusters
from trimeter.operators.clustering.points import usable_points
from trimeter.operators.clustering.refine import trim_misplaced_points
from trimeter.queries import clustering as queries
from trimeter.settings import temporarily
from trimeter.sinks.tables import read_table
from trimeter.sources.points import read_clustering
from trimeter.sources.tables import load_table

INVALID_POINTS = [(-1, None, 0), (-2, [0.0, 0.0], None)]


def join_with_input_labels(
    spark, data_dir: str, table: str, dimension: int, learned_labels
):
    points = usable_points(load_table(spark, data_dir, table), dimension).toPandas()
    joined = points.merge(
        learned_labels.toPandas(), on="point_id", how="outer", validate="one_to_one"
    )
    assert len(joined) == len(points) and joined.learned_cluster_id.notna().all()
    return joined


@pytest.mark.parametrize(
    "options",
    [{}, {"spark.sql.autoBroadcastJoinThreshold": -1}, LARGE_SCALE_CONF],
    ids=["ids", "centres", "joins"],
)
def test_trimming_matches_brute_force(spark, options):
    vectors, labels = make_blobs([250, 120, 60, 8], apart=1.2)
    ids, expected = np.arange(len(labels)), []
    for iteration in itertools.count(1):
        scores = brute_force.silhouette_scores(vectors[ids], labels[ids])
        misplaced = scores < -1e-9
        if not misplaced.any():
            expected += [
                (int(i), int(labels[i]), None, float(s)) for i, s in zip(ids, scores)
            ]
            break
        expected += [
            (int(i), int(labels[i]), iteration, float(s))
            for i, s in zip(ids[misplaced], scores[misplaced])
        ]
        ids = ids[~misplaced]
    assert iteration > 2
    with temporarily(spark, options):
        assert_same_rows(
            trim_misplaced_points(
                create_df(
                    spark,
                    to_point_rows(vectors, labels) + INVALID_POINTS,
                    POINTS_SCHEMA,
                )
            ),
            expected,
        )


def test_trimming_materializes_remaining_points_to_limit_plan_growth(
    spark, monkeypatch
):
    points = create_df(
        spark, to_point_rows(*make_blobs([250, 120, 60, 8], apart=1.2)), POINTS_SCHEMA
    )
    expected = collect_rows(trim_misplaced_points(points))
    monkeypatch.setattr("trimeter.operators.clustering.refine.MAX_RETESTS", 1)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        trimmed = trim_misplaced_points(points)
    assert_same_rows(trimmed, expected)
    assert (
        any("survivors" in path for path in trimmed.inputFiles())
        and get_physical_plan(trimmed).count("Generate inline") <= 2
    )


def test_trimming_extreme_outlier_preserves_precision(spark):
    vectors = np.array(
        [
            [0, 0],
            [0, 0.001],
            [0.001, 0],
            [1e8, 0],
            [1e8, 1],
            [1e8, 2],
            [0.004, 0],
            [-1e8, 0],
        ]
    )
    labels = np.array([0, 0, 0, 0, 1, 1, 2, 2])
    retained_ids = np.array([0, 1, 2, 4, 5, 7])
    trimmed = trim_misplaced_points(
        create_df(spark, to_point_rows(vectors, labels), POINTS_SCHEMA)
    ).where("removed_in IS NULL")
    expected = zip(
        retained_ids.tolist(),
        brute_force.silhouette_scores(
            vectors[retained_ids], labels[retained_ids]
        ).tolist(),
    )
    assert_same_rows(
        trimmed.select("point_id", "silhouette"), list(expected), tolerance=1e-15
    )


def test_single_cluster_is_not_trimmed_or_merged(spark):
    points = create_df(spark, [(1, [0.0, 0.0], 4), (2, [9.0, 9.0], 4)], POINTS_SCHEMA)
    assert_same_rows(
        trim_misplaced_points(points), [(1, 4, None, None), (2, 4, None, None)]
    )
    assert merge_closest_clusters(points).count() == 0


@pytest.mark.parametrize("layout", ["blobs", "ties"])
def test_merging_matches_brute_force(spark, either_plan, layout):
    vectors, labels = make_blobs([40, 25, 12, 6, 2, 1])
    if layout == "ties":
        vectors, labels = np.array(
            [[x, 0.0] for x in (0, 1, 2, 10, 11, 11)]
        ), np.arange(6)
    labels = 9 - 2 * labels
    actual = merge_closest_clusters(
        create_df(spark, to_point_rows(vectors, labels) + INVALID_POINTS, POINTS_SCHEMA)
    )
    expected = []
    while len(cluster_ids := sorted(set(labels.tolist()))) > 2:
        linkage, target_id, source_id = min(
            (
                brute_force.squared_distances(
                    vectors[labels == low_id], vectors[labels == high_id]
                ).mean(),
                low_id,
                high_id,
            )
            for low_id, high_id in itertools.combinations(cluster_ids, 2)
        )
        labels = np.where(labels == source_id, target_id, labels)
        score = brute_force.silhouette_scores(vectors, labels).mean()
        expected.append(
            (
                len(expected) + 1,
                target_id,
                source_id,
                linkage,
                len(cluster_ids) - 1,
                score,
            )
        )
    assert_same_rows(actual, expected)


@parametrize_tables("medium_dir", "awkward_dir")
def test_kmeans_cost_is_no_worse_than_input_labels_and_output_round_trips(
    spark, tables, tmp_path
):
    learned_labels = queries.learn_clustering(spark, tables, str(tmp_path))
    points = join_with_input_labels(spark, tables, "feature_points", 24, learned_labels)
    cluster_ids = sorted(set(points.learned_cluster_id))
    assert cluster_ids == list(range(len(cluster_ids))) and len(cluster_ids) <= 40
    assert (
        points.groupby(points.features.map(tuple)).learned_cluster_id.nunique().max()
        == 1
    )

    labelled = points[points.cluster_id.notna()]
    vectors = np.stack(labelled.features)
    learned_cost = brute_force.within_cluster_sum_of_squares(
        vectors, labelled.learned_cluster_id.to_numpy()
    )
    assert learned_cost <= brute_force.within_cluster_sum_of_squares(
        vectors, labelled.cluster_id.to_numpy()
    )

    written = read_clustering(spark, str(tmp_path / "lines"), k=40).drop("point_id")
    assert sorted(collect_rows(written)) == sorted(
        zip(points.features.map(list), points.learned_cluster_id)
    )


@pytest.mark.parametrize(
    "query", [queries.learn_clustering, queries.choose_cluster_count]
)
def test_kmeans_is_independent_of_query_plan(spark, medium_dir, query):
    expected = collect_rows(query(spark, medium_dir))
    with temporarily(spark, LARGE_SCALE_CONF):
        assert_same_rows(query(spark, medium_dir), expected)


def test_more_clusters_than_distinct_vectors(spark, either_plan):
    points = create_df(
        spark,
        [(index, [float(index % 2), 0.1], None) for index in range(10)]
        + INVALID_POINTS[:1],
        POINTS_SCHEMA,
    )
    labels = {
        (features[0], label)
        for _, features, label in collect_rows(fit_kmeans(points, k=5))
    }
    assert labels in ({(0.0, 0), (1.0, 1)}, {(0.0, 1), (1.0, 0)})
    best_clustering = choose_cluster_count(points, [2, 3, 4]).points
    assert collect_rows(best_clustering.select("k", "silhouette").distinct()) == [
        (2, 1.0)
    ]


def test_choose_cluster_count_recovers_k_for_well_separated_clusters(spark):
    vectors, labels = make_blobs([300, 100, 50, 20, 10], dimension=6, apart=30)
    best_clustering = choose_cluster_count(
        create_df(spark, to_point_rows(vectors, labels), POINTS_SCHEMA), range(2, 9)
    ).points
    actual = best_clustering.toPandas().sort_values("point_id")
    assert set(actual.k) == {5} and len(set(zip(actual.cluster_id, labels))) == 5


@parametrize_tables("medium_dir", "awkward_dir")
def test_best_clustering_reports_exact_silhouette_and_beats_input_labels(
    spark, tables, tmp_path
):
    best_clustering = queries.choose_cluster_count(spark, tables, str(tmp_path))
    points = join_with_input_labels(spark, tables, "map_points", 2, best_clustering)
    ((k, reported),) = set(zip(points.k, points.silhouette))
    expected = brute_force.silhouette_scores(
        np.stack(points.features), points.learned_cluster_id.to_numpy()
    ).mean()
    labelled = points[points.cluster_id.notna()]
    assert (
        reported == pytest.approx(expected, abs=1e-9)
        and points.learned_cluster_id.between(0, k - 1).all()
    )
    assert (
        reported
        > brute_force.silhouette_scores(
            np.stack(labelled.features), labelled.cluster_id.to_numpy()
        ).mean()
    )
    scores = dict(
        collect_rows(
            read_table(spark, str(tmp_path / "scores")).select("k", "silhouette")
        )
    )
    assert sorted(scores) == list(range(2, 13)) and scores[k] == max(scores.values())


@pytest.mark.parametrize(
    "query",
    [
        queries.trim_misplaced_points,
        queries.merge_closest_clusters,
        queries.learn_clustering,
        queries.choose_cluster_count,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
