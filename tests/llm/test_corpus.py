"""Tests for joining decisions back to document rows under small- and large-scale plans. All rows are synthetic."""

from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
)
from trimeter.llm.corpus import join_decisions, row_key, split_by_decisions
from trimeter.plans.scratch import materialize
from trimeter.settings import temporarily


def build_decisions(docs, *extra_key_columns: str):
    return materialize(
        docs.select(row_key(*extra_key_columns).alias("key")).groupBy("key").count(),
        "decisions",
    )


def test_join_decisions_preserves_edge_case_rows(spark, either_plan):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, None, None, None), (None, None, "de", None)],
        clashing=True,
    )
    selected_df = docs.filter("doc_id = 7 OR lang IS NULL")
    result_df = join_decisions(
        docs, build_decisions(selected_df, "lang"), "lang"
    ).select("row.*", col("count").alias("n"))
    selected_rows = collect_rows(selected_df)
    assert result_df.columns == [*docs.columns, "n"]
    assert_same_rows(
        result_df,
        [(*row, selected_rows.count(row) or None) for row in collect_rows(docs)],
    )


def test_rows_without_decisions_are_not_shuffled(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    joined_df, passthrough_df = split_by_decisions(
        docs, build_decisions(docs.filter("doc_id % 50 = 0"))
    )
    assert (
        joined_df.filter("count = 1").count() == 400
        and joined_df.count() == 20_000 - passthrough_df.count() < 700
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "ShuffledHashJoin" not in get_physical_plan(passthrough_df)


def test_joins_all_rows_when_decisions_exceed_filter_capacity(spark, large_scale_plans):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    joined_df, passthrough_df = split_by_decisions(
        docs, build_decisions(docs.filter("doc_id % 2 = 0"))
    )
    assert (
        joined_df.filter("count = 1").count(),
        joined_df.count(),
        passthrough_df.count(),
    ) == (1000, 2000, 0)


def test_rows_with_null_id_and_text_do_not_skew_partitions(spark, large_scale_plans):
    ids_df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id"
    )
    docs = ids_df.selectExpr("doc_id", "string(doc_id) AS text")
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_partition_share(join_decisions(docs, build_decisions(docs))) < 0.3
        )
