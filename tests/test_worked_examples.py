"""Test ties, nulls and duplicates on small inputs with hand-computed expected results."""

import math
from datetime import date

from tests.brute_force import POINTS_SCHEMA
from tests.support import assert_same_rows, create_df, parse_utc, write_table
from trimeter.incremental.labels import CurrentLabels
from trimeter.incremental.loads import apply_monthly_loads
from trimeter.incremental.ratings import CurrentRatings
from trimeter.jobs.models import run_comparison_job
from trimeter.operators.clustering.diagnostics import profile_clusters
from trimeter.operators.clustering.points import usable_points
from trimeter.operators.clustering.refine import refine_clusters
from trimeter.operators.clustering.runs import (
    rank_clusterings,
    validate_clustering_runs,
)
from trimeter.operators.ratings.agreement import compute_rater_agreement
from trimeter.operators.ratings.effects import estimate_product_effects
from trimeter.operators.ratings.ranking import top_products_explained
from trimeter.sources.tables import SCHEMAS
from trimeter.streaming.clusters import StreamingPointScores
from trimeter.streaming.ratings import DailyProductRatings

RATINGS_SCHEMA = "product_id string, user_id string, rating double"
JAN = parse_utc("2025-01-10")
FEB = parse_utc("2025-02-10")
MAR = parse_utc("2025-03-10")


def create_collinear_points_df(spark, *points: tuple):
    """Create points on the x-axis from ``(x, label)`` pairs, with IDs starting at 1."""
    return create_df(
        spark,
        [(point_id, [x, 0], label) for point_id, (x, label) in enumerate(points, 1)],
        POINTS_SCHEMA,
    )


def create_label_log_df(spark, labels_by_run: dict[int, list], *extra_rows: tuple):
    """Create a log of each run's labels, dated January with point IDs starting at 1, and append ``extra_rows``."""
    rows = [
        (point_id, run, label, JAN)
        for run, labels in labels_by_run.items()
        for point_id, label in enumerate(labels, 1)
    ]
    return create_df(spark, [*rows, *extra_rows], SCHEMAS["run_labels"])


def test_validate_clustering_runs(spark):
    runs_df = create_df(
        spark,
        [(1, "a", 2), (2, None, None), (3, "c", 2), (4, "idle", 0)],
        SCHEMAS["clustering_runs"],
    )
    points_df = create_df(
        spark, [(1, [0, 0], 9), (2, [1, math.nan], 9), (3, [2, 2], None)], POINTS_SCHEMA
    )
    corrections = (2, 1, 7, FEB), (2, 1, 1, FEB), (2, 1, None, MAR), (99, 1, 5, JAN)
    log_df = create_label_log_df(
        spark, {1: [0, -4], 2: [0, 0, 1], 3: [1, None, 2], 8: [0]}, *corrections
    )
    expected = [
        (1, 2, 2, 1, 1, 2, 0, 1, True),
        (2, None, 3, 0, 0, 2, 3, 1, False),
        (3, 2, 2, 1, 0, 2, 1, 0, False),
    ]
    assert_same_rows(
        validate_clustering_runs(runs_df, points_df, log_df, 2),
        [*expected, (4, 0, 0, 3, 0, 0, 0, 0, False)],
    )


def test_rank_clusterings(spark):
    runs_df = create_df(
        spark, [(run, "same", 2) for run in range(1, 6)], SCHEMAS["clustering_runs"]
    )
    points_df = create_collinear_points_df(spark, (0, None), (0, None), (2, None))
    log_df = create_label_log_df(
        spark, {1: [0, 1, 1], 2: [5, 5, 3], 3: [0, 0, 1], 4: [0, 0, None]}
    )
    # In run 1 the silhouette scores are 1, -1 and (4 - 2) / 4.
    expected = [
        (1, 3, 2, 1 / 6, 3),
        (2, 3, 2, 1.0, 1),
        (3, 3, 2, 1.0, 2),
        (4, 2, 1, None, None),
        (5, 0, 0, None, None),
    ]
    assert_same_rows(
        rank_clusterings(runs_df, points_df, log_df).drop("run_name"), expected
    )


def test_run_comparison_job(spark, tmp_path):
    log_df = create_label_log_df(
        spark,
        {1: [0, 0, 1, 1], 2: [7, 7, 3, 9], 3: [0, 1, 0, 1], 4: [5]},
        (4, 2, 3, FEB),
        (9, 5, 0, JAN),
    )
    expected = [(1, 2, 4, 1.0, 1.0), (1, 3, 4, -0.5, 0.0), (2, 3, 4, -0.5, 0.0)]
    assert_same_rows(
        run_comparison_job(log_df, str(tmp_path)),
        expected + [(run, 4, 1, 1.0, 1.0) for run in (1, 2, 3)],
    )
    overlaps_df = spark.read.parquet(f"{tmp_path}/overlaps").filter("other_run_id = 2")
    assert_same_rows(overlaps_df, [(1, 2, 0, 7, 2), (1, 2, 1, 3, 2)])


def test_top_products_explained(spark):
    rows = [
        ("b", "amy", 5),
        ("c", "amy", 1),
        ("b", "Zed", 4),
        ("c", "Zed", 0),
        ("a", "bob", 4),
        ("c", "bob", 1),
    ]
    ratings_df = create_df(
        spark, [*rows, rows[-1], ("b", None, 5), ("a", "bob", math.inf)], RATINGS_SCHEMA
    )
    expected = [
        (1, "a", 2.0, 1, "bob", 4.0, 2.0, 3),
        (2, "b", 2.0, 2, "Zed", 4.0, 2.0, 2),
    ]
    assert_same_rows(
        top_products_explained(ratings_df, 10),
        [*expected, (3, "c", -1.0, 4, "bob", 1.0, 2.0, 3)],
    )


def test_product_effects(spark):
    ratings_df = create_df(
        spark,
        [("a", "u", 5), ("b", "u", 1), ("a", "v", 2), ("c", "w", 3), ("c", "w", None)],
        RATINGS_SCHEMA,
    )
    # The gap between a and b converges to 4, with the error shrinking by 75% per iteration, while 2a + b stays 0.
    gap = 4 - 4 / 4**10
    expected = [
        ("a", 2, 1.0, gap / 3),
        ("b", 1, -2.0, -2 * gap / 3),
        ("c", 1, 0.0, 0.0),
    ]
    assert_same_rows(estimate_product_effects(ratings_df, 10), expected)


def test_rater_agreement(spark):
    rows = [
        ("a", "u", 5),
        ("b", "u", 1),
        ("a", "v", 9),
        ("b", "v", 5),
        ("a", "w", 1),
        ("b", "w", 3),
        ("c", "x", 4),
    ]
    ratings_df = create_df(
        spark,
        [*rows, ("d", "y", 1), ("d", "y", 2), ("d", "z", 5), ("c", "u", math.nan)],
        RATINGS_SCHEMA,
    )
    expected = [
        ("u", 2, 1.5, 1.0),
        ("v", 2, 1.5, 1.0),
        ("w", 2, 3.0, -1.0),
        ("x", 0, None, None),
    ]
    assert_same_rows(
        compute_rater_agreement(ratings_df),
        [*expected, ("y", 1, 0.0, None), ("z", 1, 0.0, None)],
    )


def test_cluster_profiles(spark):
    points_df = create_collinear_points_df(
        spark, (0, -1), (4, -1), (2, -1), (6, -1), (1e6, 3), (5, None)
    )
    expected = [(-1, 4, [3.0, 0.0], 20.0, 9.0, 2), (3, 1, [1e6, 0.0], 0.0, 0.0, 5)]
    assert_same_rows(profile_clusters(points_df), expected)


def test_refine_clusters_breaks_ties_by_label_and_drops_empty_clusters(spark):
    # Cluster 7's centroid starts at 5 and both its points are reassigned. The point at 12 is equidistant from 10 and 14.
    points_df = create_collinear_points_df(
        spark, (0, 4), (1, 7), (9, 7), (10, 5), (12, 6), (16, 6), (3, None)
    )
    assert_same_rows(
        refine_clusters(points_df),
        [(1, 4, 4), (2, 7, 4), (3, 7, 5), (4, 5, 5), (5, 6, 5), (6, 6, 6)],
    )


def test_current_ratings(spark, tmp_path):
    current = [("late", "u", 2, FEB, FEB), ("undated", "u", 1, JAN, JAN)]
    current += [("resent", "u", 1, JAN, MAR), ("tie", "u", 4, JAN, JAN)]
    superseded = [("late", "u", 5, JAN, MAR), ("undated", "u", 5, None, MAR)]
    superseded += [("resent", "u", 5, JAN, FEB), ("tie", "u", 3, JAN, JAN)]
    ratings_df = create_df(
        spark,
        [*current, *superseded, current[0], ("tie", "u", None, MAR, MAR)],
        SCHEMAS["ratings"],
    )
    result_df = apply_monthly_loads(
        CurrentRatings(spark, str(tmp_path)), ratings_df, "arrived_at"
    )
    assert_same_rows(
        result_df,
        [
            (user, product, float(rating), *times)
            for product, user, rating, *times in current
        ],
    )


def test_current_labels(spark, tmp_path):
    updates = (
        (1, 1, 3, MAR),
        (2, 1, 2**31 - 1, FEB),
        (2, 1, -(2**31), FEB),
        (3, 1, None, MAR),
    )
    log_df = create_label_log_df(spark, {1: [3, 0, 8, None]}, *updates)
    result_df = apply_monthly_loads(
        CurrentLabels(spark, str(tmp_path)), log_df, "labelled_at"
    )
    assert_same_rows(
        result_df,
        [
            (1, 1, 3, MAR, JAN, False),
            (1, 2, -(2**31), FEB, JAN, True),
            (1, 3, 8, JAN, JAN, False),
        ],
    )


def test_daily_ratings_deduplicate_redeliveries_regardless_of_lateness(spark, tmp_path):
    evening = parse_utc("2025-01-10 23:59:59")
    midnight = parse_utc("2025-01-11")
    initial_rows = [
        ("a", "u", 4, evening, JAN),
        ("a", "u", 0.0, evening, JAN),
        ("a", "u", 4, midnight, JAN),
    ]
    late_rows = [
        ("a", "v", 5, JAN, MAR),
        ("a", "u", 4, evening, MAR),
        ("a", "u", -0.0, evening, MAR),
    ]
    invalid_rows = [
        ("a", "u", 1, None, FEB),
        (None, "u", 1, JAN, FEB),
        ("a", "u", math.nan, JAN, FEB),
    ]
    write_table(
        tmp_path / "ratings",
        initial_rows + invalid_rows + late_rows,
        SCHEMAS["ratings"],
    )
    result_df = DailyProductRatings(spark, f"{tmp_path}/out").replay(
        f"{tmp_path}/ratings", SCHEMAS["ratings"]
    )
    assert_same_rows(
        result_df,
        [(date(2025, 1, 10), "a", 3, 3.0, 5.0), (date(2025, 1, 11), "a", 1, 4.0, 4.0)],
    )


def test_streaming_point_scores(spark, tmp_path):
    reference_df = usable_points(
        create_collinear_points_df(spark, (0, 0), (2, 0), (10, 1), (12, 1)), 2
    )
    new_points = [
        (11, [1, 0], 0),
        (12, [6, 0], 1),
        (13, [1, 0], 5),
        (14, [1, 0], 5),
        (15, [1, 0], None),
        (16, [1], 0),
    ]
    write_table(tmp_path / "points", new_points, POINTS_SCHEMA)
    expected = [(11, 0, 1.0, 101.0, 100 / 101), (12, 1, 26.0, 26.0, 0.0)]
    expected += [(point_id, 5, None, 1.0, None) for point_id in (13, 14)]
    assert_same_rows(
        StreamingPointScores(spark, f"{tmp_path}/out", reference_df).replay(
            f"{tmp_path}/points", POINTS_SCHEMA
        ),
        expected,
    )
