"""Tests that the plan helpers return exact results and distribute hot keys across partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    row_number,
    when,
)

from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
)
from trimeter.plans.blocks import join_in_blocks
from trimeter.plans.partitions import (
    fixed_partitions_for,
    spread,
    repartition_small_input,
)
from trimeter.plans.ranking import with_global_rank, top_n_per_group
from trimeter.plans.running import with_running_totals
from trimeter.plans.scratch import new_scratch_path, get_checkpoint_dir
from trimeter.plans.skew import join_summary
from trimeter.plans.summaries import collect_if_small, outer_join_summaries
from trimeter.queries import clustering, ratings, text
from trimeter.settings import MAX_BROADCAST_VALUES, temporarily


def test_join_summary_distributes_hot_key_across_partitions(spark, large_scale_plans):
    df = spark.range(6000).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    summary = df.groupBy("key").agg(count("*").alias("n"))
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = join_summary(df, summary, ["key"], "n")
        assert_same_rows(joined, df.join(summary, "key"))
        assert largest_partition_share(df.join(summary, "key")) > 0.5
        assert largest_partition_share(joined) < 0.25


def test_join_summary_distributes_duplicate_rows(spark, large_scale_plans):
    df = spark.range(0, 4000, numPartitions=16).select(least("id", lit(0)).alias("key"))
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_partition_share(
                join_summary(df, df.groupBy("key").count(), ["key"], "count")
            )
            < 0.5
        )


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_running_totals_match_window_aggregation(
    spark, large_scale_plans, monkeypatch, partitions
):
    rng = random.Random(partitions)
    times = [rng.choice([5, 5, rng.randrange(30)]) for _ in range(600)]
    random_rows = [(rng.choice("aaaabcdefg"), time, rng.random()) for time in times]
    df = create_df(
        spark,
        random_rows + [("a", 5, 1.0)] * 200 + [("z", 1, 2.0)],
        "key string, time int, value double",
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = df.select(
        "*",
        count("*").over(window).alias("n"),
        F.sum("value").over(window).alias("total"),
    )
    monkeypatch.setattr(
        "trimeter.plans.running.fixed_partitions_for", lambda _: partitions
    )
    assert_same_rows(with_running_totals(df, "key", "time", "value"), expected)


def test_running_totals_distribute_duplicate_rows_across_partitions(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 200_000, numPartitions=16).select(
        key, lit(1).alias("time"), lit(1.0).alias("value")
    )
    totals = with_running_totals(df, "key", "time", "value")
    assert largest_partition_share(totals) < 1.5 / fixed_partitions_for(df)
    assert_same_rows(totals.select("running_count").distinct(), [(1,), (100_000,)])


def test_running_totals_split_hot_key_with_single_shuffle(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 200_000, numPartitions=4).select(
        key, col("id").alias("time"), lit(1.0).alias("value")
    )
    totals = with_running_totals(df, "key", "time", "value")
    assert largest_partition_share(totals) < 2 / fixed_partitions_for(df)
    assert totals.filter(
        "running_count != if(key = 0, time div 2 + 1, 1) OR running_sum != running_count"
    ).isEmpty()
    plan_before_broadcast = get_physical_plan(totals).partition("BroadcastExchange")[0]
    assert (
        "Range (" in plan_before_broadcast
        and plan_before_broadcast.count("Exchange") == 1
    )


def test_global_rank_handles_ties_across_range_partitions(spark, either_plan):
    df = spark.range(500).select(
        "id", greatest(col("id") * 7 % 11, lit(5)).alias("score")
    )
    by_score = Window.orderBy(desc("score"))
    rank = row_number().over(Window.orderBy(desc("score"), "id"))
    expected = df.select(
        "*", rank.alias("rank"), F.rank().over(by_score).alias("shared_rank")
    )
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(with_global_rank(df, col("score"), "id"), expected)


@pytest.mark.parametrize("limit", [2, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(3000).select((col("id") % 2).alias("group"), "id")
    expected = [(row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2 * limit)]
    assert_same_rows(top_n_per_group(df, ["group"], ["id"], limit), expected)


def test_join_in_blocks_pairs_matching_rows_exactly_once(spark, either_plan):
    df = create_df(spark, [(1, x) for x in range(10)] + [(2, 10)], "key int, x int")
    model = create_df(spark, [(1, y) for y in range(5)] + [(3, 5)], "key int, y int")
    joined = join_in_blocks(df, model, ["key"])
    assert_same_rows(
        joined.select("x", inline("block")),
        [(x, y) for x in range(10) for y in range(5)],
    )
    assert_same_rows(joined.select("key", "x").distinct(), df)


def test_collect_if_small_returns_none_above_broadcast_limit(spark):
    with temporarily(spark, {MAX_BROADCAST_VALUES.key: 10}):
        assert collect_if_small(spark.range(10)).num_rows == 10
        assert collect_if_small(spark.range(11)) is None
        assert collect_if_small(spark.range(3), array_length=4) is None


def test_outer_join_summaries_matches_null_keys(spark):
    left = create_df(spark, [(None, 1), ("a", 2)], "k string, x int")
    right = create_df(spark, [(None, 3)], "k string, y int")
    assert_same_rows(
        outer_join_summaries(left, right, keys=["k"]), [(None, 1, 3), ("a", 2, None)]
    )


def test_spread_repartitions_rows_evenly(spark):
    repartitioned = spread(spark.range(0, 100, numPartitions=1), 4, cache=True)
    assert repartitioned.is_cached and largest_partition_share(repartitioned) == 0.25
    repartitioned.unpersist()
    with pytest.raises(ValueError, match="num_partitions"):
        spread(repartitioned, 0)


def test_repartition_small_input_does_not_shuffle_large_input(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**12), "id", min_partitions=4)
    )
    assert (
        repartition_small_input(
            spark.range(0, 100, numPartitions=1), "id", min_partitions=4
        ).rdd.getNumPartitions()
        == 4
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and second.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_top_products_prunes_columns_and_does_not_shuffle_ratings(
    spark, sample_dir, large_scale_plans
):
    plan = get_physical_plan(ratings.top_products(spark, sample_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "rated_at" not in plan
        and "IsNotNull(user_id)" in plan
    )
    assert "hashpartitioning(user_id" not in plan


def test_group_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        clustering.cluster_outliers(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.exact_silhouette_points,
        clustering.misplaced_points,
        text.term_frequencies,
        text.document_word_stats,
    ],
)
def test_per_row_queries_do_not_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (
        "Exchange" not in plan and "Join" not in plan and plan.count("EvalPython") <= 1
    )
