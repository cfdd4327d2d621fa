"""Test that bucketed lookups return complete results per key and small loads read only a fraction of the stored bytes."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_bytes_read,
    create_df,
    get_physical_plan,
    collect_rows,
)
from trimeter import cli
from trimeter.incremental.ratings import ProductScores
from trimeter.operators.ratings.normalize import max_normalized_rating
from trimeter.operators.ratings.ranking import top_products
from trimeter.plans.sieve import apply_bloom_filter
from trimeter.queries import ratings, ratings_sql
from trimeter.settings import MAX_BROADCAST_VALUES, ROWS_PER_BUCKET, temporarily
from trimeter.sinks.buckets import BucketedTable, lookup_bucketed_table, write_buckets
from trimeter.streaming.ratings import StreamingTopProducts

RATINGS_SCHEMA = "product_id string, user_id string, rating double"


def create_counts_table(spark, table_dir: Path) -> BucketedTable:
    return BucketedTable(
        spark,
        str(table_dir),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        "id",
        fan_in=9,
    )


def test_lookup_returns_complete_totals_across_load_sizes_with_saturated_bloom_filter(
    spark, tmp_path
):
    load_sizes = [4000, 0, 10, 300]
    lookup_keys = [*range(3, 400, 9), -1, None]
    with temporarily(spark, {ROWS_PER_BUCKET.key: 150, MAX_BROADCAST_VALUES.key: 0}):
        for size in load_sizes:
            create_counts_table(spark, tmp_path).merge(
                spark.range(size).withColumn("n", lit(1)), f"load-{size}"
            )
        table = create_counts_table(spark, tmp_path)
        actual = dict(
            collect_rows(
                table.look_up(
                    create_df(spark, [(key,) for key in lookup_keys], "id int")
                )
            )
        )
        assert table.look_up(spark.range(0)).collect() == []
    totals = Counter(key for size in load_sizes for key in range(size))
    assert (
        actual.items() <= totals.items()
        and actual.keys() >= set(lookup_keys[:-2])
        and len(actual) < 2 * len(lookup_keys)
    )
    assert_same_rows(table.read(), list(totals.items()))
    assert [
        len(list(Path(folder).glob("*=*"))) for folder in reversed(table.folders())
    ] == [32, 1, 1, 2]


def test_duplicate_keys_from_large_load_are_aggregated_on_read_and_merge(
    spark, tmp_path
):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    load_df = spark.range(200).selectExpr("1 AS n", "id % 100 AS id")
    with temporarily(spark, {ROWS_PER_BUCKET.key: 100}):
        for load_number, n_stored in enumerate([200, 100, 300], 1):
            table = BucketedTable(
                spark, str(tmp_path), sum_counts, "id", fan_in=2, seldom_repeat=True
            )
            table.merge(load_df, f"load-{load_number}")
            assert table.read_unmerged().count() == n_stored
            assert_same_rows(
                table.read(), [(key, 2 * load_number) for key in range(100)]
            )
        assert (0, 6) in collect_rows(table.look_up(spark.range(1)))


def test_export_is_idempotent_and_lookup_prunes_buckets(spark, tmp_path, capsys):
    df = spark.range(90_000).selectExpr(
        "md5(string(id)) AS note", "if(id % 3 = 0, 7, nullif(id % 1000, 1)) AS user"
    )
    df.write.parquet(f"{tmp_path}/table")
    for _ in range(2):
        cli.main(
            f"export-buckets {tmp_path}/table user --output {tmp_path}/out".split()
        )
    export_dir = tmp_path / "out" / "buckets"
    stored_bytes = sum(file.stat().st_size for file in export_dir.rglob("*.parquet"))
    bytes_read_before = get_bytes_read(spark)
    cli.main(f"look-up {export_dir} 5 5 999 4000 --output {tmp_path}/out".split())
    assert get_bytes_read(spark) - bytes_read_before < stored_bytes / 8
    assert capsys.readouterr().out == "90000 rows written\n" * 2 + "120 rows written\n"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/rows"),
        [row for row in collect_rows(df) if row[1] in (5, 999)],
    )
    assert (
        lookup_bucketed_table(
            str(export_dir), create_df(spark, [(7,), (None,)], "any int")
        ).count()
        == 30_060
    )


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr("0 AS key", "id")
    with temporarily(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        write_buckets(df, f"{tmp_path}/hot", "key", depth=3)
    (bucket,) = (tmp_path / "hot").glob("*=*")
    assert len(list(bucket.glob("*.parquet"))) > 3


@pytest.mark.parametrize(
    "is_live", [False, True], ids=["product_scores", "live_top_products"]
)
def test_small_load_reads_small_fraction_of_history(spark, tmp_path, is_live):
    column_exprs = (
        "md5(string(id div 2)) AS product_id",
        "md5(string(id % 299993)) AS user_id",
        "hash(id) / 1e9 AS rating",
    )
    history_df = spark.range(600_000).selectExpr(*column_exprs)
    (top_rater_id,) = (
        history_df.filter("product_id = md5('5')")
        .orderBy(desc("rating"))
        .select("user_id")
        .first()
    )
    load_df = create_df(spark, [("new", top_rater_id, 9.0)], RATINGS_SCHEMA)
    table = (
        StreamingTopProducts(spark, str(tmp_path), 1)
        if is_live
        else ProductScores(spark, str(tmp_path))
    )
    with temporarily(spark, {ROWS_PER_BUCKET.key: 10_000}):
        table.apply(history_df, "history")
        stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        bytes_read_before = get_bytes_read(spark)
        table.apply(load_df, "small")
        assert get_bytes_read(spark) - bytes_read_before < stored_bytes / 8
    expected_df = (
        top_products(history_df.union(load_df), 1)
        if is_live
        else max_normalized_rating(history_df.union(load_df))
    )
    joined_df = table.read().join(
        expected_df.withColumnRenamed("max_norm_rating", "right"), "product_id", "full"
    )
    assert joined_df.filter(
        "NOT (abs(max_norm_rating - right) < 1e-9) <=> true"
    ).isEmpty()


@pytest.mark.parametrize(
    "query, sql",
    [
        (ratings.refresh_product_scores, ratings_sql.PRODUCT_SCORES_AFTER_LOADS),
        (ratings.stream_top_products, ratings_sql.TOP_PRODUCTS),
        (ratings.stream_rater_sessions, ratings_sql.RATER_SESSIONS),
    ],
    ids=["scores", "top", "sessions"],
)
def test_small_buckets_do_not_change_results(
    spark, awkward_dir, every_load_is_small, query, sql
):
    with temporarily(spark, {ROWS_PER_BUCKET.key: 20}):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize("n_wanted, is_shuffled", [(2500, False), (20_000, True)])
def test_bloom_filter_stays_selective_and_falls_back_to_join_when_saturated(
    spark, large_scale_plans, n_wanted, is_shuffled
):
    with temporarily(spark, {MAX_BROADCAST_VALUES.key: 1000}):
        filtered_df = apply_bloom_filter(spark.range(100_000), spark.range(n_wanted))
    assert filtered_df.filter(col("id") < n_wanted).count() == n_wanted
    assert filtered_df.count() - n_wanted < (1 if is_shuffled else 2000)
    assert ("ShuffledHashJoin" in get_physical_plan(filtered_df)) == is_shuffled
