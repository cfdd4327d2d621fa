import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, lit

from tests import brute_force
from tests.brute_force import POINTS_SCHEMA, make_blobs, to_point_rows
from tests.support import (
    assert_same_rows,
    create_df,
    is_near_quantile,
    parametrize_tables,
    collect_rows,
)
from trimeter.operators.clustering import silhouette
from trimeter.operators.clustering.euclidean import approx_euclidean_silhouette
from trimeter.operators.clustering.sampling import stratified_sample
from trimeter.operators.clustering.studies import silhouette_experiment_table
from trimeter.queries import clustering as queries

EXAMPLE_POINTS = {
    1: ([0.0, 0.0], 0),
    2: ([0.0, 2.0], 0),
    3: ([4.0, 0.0], 1),
    4: ([4.0, 2.0], 1),
    5: ([10.0, 0.0], 2),
    6: ([10.0, 2.0], 2),
    7: ([0.0, 0.0], 1),
}


def create_example_points_df(spark, point_ids):
    return create_df(
        spark,
        [(point_id, *EXAMPLE_POINTS[point_id]) for point_id in point_ids],
        POINTS_SCHEMA,
    )


@pytest.mark.parametrize(
    "points, sample, t, estimate, exact",
    [
        pytest.param(
            [1, 2, 3, 4], [1, 2, 3, 4], 2, 8 / 9, 8 / 9, id="whole input sampled"
        ),
        pytest.param(
            [1, 2, 3, 4],
            [1, 2, 3],
            1,
            619 / 720,
            37 / 40,
            id="drawn size differs from t",
        ),
        pytest.param(
            [1, 2, 3, 4, 5, 6],
            [1, 2, 3, 4],
            1,
            -1 / 3,
            8 / 9,
            id="a cluster draws nothing",
        ),
        pytest.param([1, 2, 3, 4], [], 1, 0.0, None, id="no cluster draws anything"),
        pytest.param([1, 7], [1, 7], 1, 0.0, 0.0, id="coincident clusters"),
        pytest.param([1, 2], [1, 2], 2, None, None, id="one cluster"),
        pytest.param([1, 2, 3], [1, 2, 3], 2, 37 / 40, 37 / 40, id="one-point cluster"),
    ],
)
def test_hand_computed_cases(spark, points, sample, t, estimate, exact):
    distances = silhouette.cohesion_separation(
        create_example_points_df(spark, points),
        create_example_points_df(spark, sample),
        t,
    )
    assert_same_rows(
        distances.agg(avg(silhouette.silhouette_coefficient(col("a"), col("b")))),
        [(estimate,)],
    )
    assert_same_rows(
        silhouette.exact_silhouette(create_example_points_df(spark, sample)).select(
            "silhouette"
        ),
        [(exact,)],
    )


def test_omitting_t_divides_by_actual_sample_size_and_ignores_unsampled_clusters(
    spark, either_plan
):
    distances = silhouette.cohesion_separation(
        create_example_points_df(spark, [1, 4, 5]),
        create_example_points_df(spark, [1, 2, 3]),
    )
    assert_same_rows(
        distances, [(1, 0, 2.0, 16.0), (4, 1, 4.0, 18.0), (5, 2, None, 36.0)]
    )


@pytest.mark.parametrize("dimension", [1, 3, 30])
def test_silhouette_is_invariant_to_translation_scaling_and_relabelling(
    spark, dimension
):
    vectors, labels = make_blobs([200, 30, 5, 1], dimension)
    vectors = np.round(vectors * 1024) / 1024
    transformed = create_df(
        spark, to_point_rows(vectors * 4 + 2.0**24, 7 - 3 * labels), POINTS_SCHEMA
    ).repartition(5)
    actual = silhouette.exact_silhouette_points(transformed).select(
        "point_id", "silhouette"
    )
    assert_same_rows(
        actual, list(enumerate(brute_force.silhouette_scores(vectors, labels).tolist()))
    )


def test_supports_string_labels(spark, either_plan):
    points = create_example_points_df(spark, [1, 2, 3, 4]).withColumn(
        "cluster_id", concat(lit("c"), "cluster_id")
    )
    assert_same_rows(silhouette.exact_silhouette(points), [(4, 2, 8 / 9)])


@pytest.mark.parametrize("bad", [[1.0], [1.0, math.nan], [None, 1.0]])
def test_unfiltered_invalid_vectors_raise_error(spark, bad):
    points = create_df(
        spark, [(1, [0.0, 0.0], 0), (2, None, 0), (3, bad, 1)], POINTS_SCHEMA
    )
    with pytest.raises(Exception, match="every vector must be 2 finite numbers"):
        silhouette.exact_silhouette(points).collect()


def test_samples_are_nested_and_independent_of_partitioning(spark):
    points = create_df(spark, to_point_rows(*make_blobs([900, 100, 4])), POINTS_SCHEMA)

    def get_sampled_ids(df, t, seed=42):
        return {
            point_id for point_id, *_ in collect_rows(stratified_sample(df, t, seed))
        }

    small_sample = get_sampled_ids(points, 5)
    large_sample = get_sampled_ids(points, 50)
    assert (
        set(range(1000, 1004)) < small_sample < large_sample
        and 75 < len(large_sample) < 135
    )
    assert (
        get_sampled_ids(points.repartition(7), 50)
        == large_sample
        != get_sampled_ids(points, 50, seed=1)
    )


@pytest.mark.parametrize("t", [0, -1, None, 2.5])
@pytest.mark.parametrize(
    "operator",
    [
        stratified_sample,
        silhouette.approx_silhouette,
        silhouette.silhouette_report,
        silhouette_experiment_table,
    ],
)
def test_t_must_be_a_positive_integer(spark, operator, t):
    with pytest.raises(ValueError, match="t must be"):
        operator(create_example_points_df(spark, [1, 3]), t)


@parametrize_tables("large_dir", "awkward_dir")
def test_approx_silhouette_is_close_for_large_sample_and_exact_for_full_sample(
    spark, tables
):
    scores = queries.exact_silhouette_points(spark, tables).toPandas()
    sizes = scores.cluster_id.value_counts()
    expected = (
        len(scores),
        len(sizes),
        pytest.approx(sizes.clip(upper=2000).sum(), rel=0.1),
    )
    assert collect_rows(queries.approx_silhouette(spark, tables)) == [
        (*expected, pytest.approx(scores.silhouette.mean(), abs=0.04))
    ]
    assert_same_rows(
        silhouette.approx_silhouette(
            create_example_points_df(spark, [1, 2, 3, 4]), t=2
        ),
        [(4, 2, 4, 8 / 9)],
    )


@parametrize_tables("large_dir", "awkward_dir")
def test_percentiles_are_within_one_percent_rank_error(spark, tables):
    values = defaultdict(list)
    for _, cluster, _, _, value in collect_rows(
        queries.exact_silhouette_points(spark, tables)
    ):
        values[cluster].append(value)
    estimates = collect_rows(queries.approx_silhouette_quantiles(spark, tables))
    assert len(estimates) == 5 * len(values)
    for cluster, percentile, n, estimate in estimates:
        assert n == len(values[cluster]) and is_near_quantile(
            estimate, values[cluster], percentile / 100
        )


def test_euclidean_silhouette_is_exact_for_small_clusters(spark, either_plan):
    vectors, labels = make_blobs([60, 25, 6, 1])
    vectors[labels == 2] = vectors[labels == 3] = [0.1, 0.7]
    rows = to_point_rows(vectors - 128.6, labels) + [
        (-1, None, 0),
        (-2, [0.0, 0.0], None),
    ]
    expected = brute_force.silhouette_scores(vectors, labels, squared=False).mean()
    assert_same_rows(
        approx_euclidean_silhouette(create_df(spark, rows, POINTS_SCHEMA)),
        [(92, 4, expected)],
        tolerance=1e-7,
    )
    assert collect_rows(
        approx_euclidean_silhouette(create_example_points_df(spark, [1, 2]))
    ) == [(2, 1, None)]


def test_euclidean_estimate_is_robust_to_outliers(spark):
    vectors, labels = make_blobs([5000, 2500, 1500, 40])
    vectors[::300] *= 25
    points = create_df(spark, to_point_rows(vectors, labels), POINTS_SCHEMA)
    expected = brute_force.silhouette_scores(vectors, labels, squared=False).mean()
    for seed in range(3):
        assert approx_euclidean_silhouette(
            points, seed=seed
        ).first().silhouette == pytest.approx(expected, abs=0.02)
