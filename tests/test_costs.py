"""Test operator shuffle volume and memory use when no table is small enough to broadcast."""

import pytest
from pyspark.sql.functions import desc, expr

from tests.support import (
    largest_partition_share,
    get_physical_plan,
    get_rows_read,
    get_shuffle_write_total,
    task_metrics,
)
from trimeter.incremental.ratings import ProductScores
from trimeter.operators.ratings.recommend import recommend_products
from trimeter.operators.ratings.similarity import find_similar_products
from trimeter.plans.intervals import range_join
from trimeter.plans.running import with_running_totals
from trimeter.settings import (
    ROWS_PER_BUCKET,
    ROWS_PER_SALT_BUCKET,
    ROWS_PER_TASK,
    temporarily,
)
from trimeter.streaming.sessions import StreamingRaterSessions

N_RATINGS, N_USERS = 20_000, 500


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def ratings(spark, tmp_path):
    spark.range(0, N_RATINGS, numPartitions=2).selectExpr(
        "left(md5(string(pmod(hash(id), 1000))), 12) AS product_id",
        f"right(md5(string(id % {N_USERS})), 12) AS user_id",
        "pmod(xxhash64(id), 5) + 1D AS rating",
        "timestamp_seconds(id * 600) AS rated_at",
    ).write.parquet(f"{tmp_path}/ratings")
    return spark.read.parquet(f"{tmp_path}/ratings")


def test_recommendation_candidates_are_not_shuffled_individually(
    spark, ratings, tmp_path
):
    with task_metrics(spark, tmp_path) as tasks:
        assert recommend_products(ratings).toArrow().num_rows == 10 * N_USERS
    assert get_shuffle_write_total(tasks, "Records") < 8 * N_RATINGS


def test_similarity_shuffle_bytes_per_rating_are_bounded(spark, ratings, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        assert find_similar_products(ratings).toArrow().num_rows > 0
    assert get_shuffle_write_total(tasks, "Bytes") < 155 * N_RATINGS


def test_session_batch_is_shuffled_once_per_stored_table(spark, ratings, tmp_path):
    table = StreamingRaterSessions(spark, f"{tmp_path}/sessions")
    with temporarily(spark, {ROWS_PER_BUCKET.key: 5000}), task_metrics(
        spark, tmp_path
    ) as tasks:
        table.apply(ratings, "batch")
    assert table.read().count() == N_RATINGS
    assert get_shuffle_write_total(tasks, "Records") < 3.5 * N_RATINGS


def test_late_session_batch_with_hot_user_is_scanned_three_times(
    spark, ratings, tmp_path
):
    skewed_df = ratings.withColumn("user_id", expr("if(rating = 1, 'hot', user_id)"))
    table = StreamingRaterSessions(spark, f"{tmp_path}/sessions")
    table.apply(skewed_df.orderBy(desc("rated_at")).limit(100), "first")
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 1000}), task_metrics(
        spark, tmp_path
    ) as tasks:
        table.apply(skewed_df, "late")
    assert table.read().groupBy().sum("n_ratings").first()[0] == N_RATINGS + 100
    # The bound also covers two scans of the hot user's rows (20% of the batch) and one scan of the new state
    # for each of the other two tables.
    assert get_rows_read(tasks) < 6.5 * N_RATINGS


def test_large_load_is_shuffled_once_per_index_and_once_for_scores(
    spark, ratings, tmp_path
):
    table = ProductScores(spark, f"{tmp_path}/scores")
    with temporarily(spark, {ROWS_PER_BUCKET.key: 2500}), task_metrics(
        spark, tmp_path
    ) as tasks:
        table.apply(ratings, "load")
    assert table.read().groupBy().sum("n_ratings").first()[0] == N_RATINGS
    assert get_shuffle_write_total(tasks, "Records") < 4 * N_RATINGS


def test_large_load_aggregates_user_totals_once(spark, ratings, tmp_path):
    table = ProductScores(spark, f"{tmp_path}/scores")
    with task_metrics(spark, tmp_path) as tasks:
        table.apply(ratings, "load")
    # Expect six scans: one to copy the load, three to populate the history, and two to score and count the products.
    assert get_rows_read(tasks) < 6.5 * N_RATINGS


def test_stored_user_totals_include_duplicates_and_empty_ids_but_exclude_invalid_rows(
    spark, tmp_path
):
    schema = "user_id string, product_id string, rating double"
    invalid_rows = [
        (None, "a", 1.0),
        ("", None, 1.0),
        ("", "a", None),
        ("", "a", float("nan")),
    ]
    loads = {
        "empty": [],
        "odd": [("", "a", 5.0), ("", "a", 5.0), *invalid_rows],
        "last": [("", "", 2.0)],
    }
    table = ProductScores(spark, f"{tmp_path}/scores")
    for load_id, rows in loads.items():
        table.apply(spark.createDataFrame(rows, schema), load_id)
    assert sorted(map(tuple, table.read().collect())) == [
        ("", 1, -2.0, "last"),
        ("a", 2, 1.0, "last"),
    ]


def build_interval_join(spark):
    """Join 10,000 rows with distinct keys to one interval each. Every interval fits in a single bin."""
    df = spark.range(10_000).selectExpr("id AS key", "id * 4 AS time")
    intervals_df = df.selectExpr("key", "time AS start", "time + 1 AS end")
    return range_join(df, intervals_df, ["key"], "time", "start", "end")


def test_interval_join_bounds_hash_table_size_per_task(spark):
    with temporarily(spark, {ROWS_PER_TASK.key: 500}):
        assert build_interval_join(spark).count() == 10_000
        assert largest_partition_share(build_interval_join(spark)) < 0.07
    with temporarily(spark, {ROWS_PER_TASK.key: 5}):
        assert "ShuffledHashJoin" not in get_physical_plan(build_interval_join(spark))


def test_interval_join_skips_bin_counts_for_unskewed_keys(spark, tmp_path):
    df = spark.range(10_000).selectExpr("id div 100 AS key", "id * 8 AS time")
    intervals_df = spark.range(100).selectExpr(
        "id AS key", "id * 800 AS start", "id * 800 + 1 AS end"
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            range_join(df, intervals_df, ["key"], "time", "start", "end").count() == 100
        )
    assert get_shuffle_write_total(tasks, "Records") < 12_000


def test_running_totals_sort_bounded_rows_per_task(spark):
    df = spark.range(10_000).selectExpr("id div 2 AS key", "id AS time", "1D AS value")
    with temporarily(spark, {ROWS_PER_TASK.key: 500}):
        assert (
            largest_partition_share(with_running_totals(df, "key", "time", "value"))
            < 0.09
        )
