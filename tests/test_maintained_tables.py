"""Tests that incremental loads and streams process every row exactly once, regardless of where they fail."""

import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    parse_utc,
    write_table,
)
from trimeter.incremental.loads import apply_monthly_loads
from trimeter.incremental.ratings import ProductScores
from trimeter.incremental.words import WordCounts
from trimeter.operators.ratings.normalize import max_normalized_rating
from trimeter.operators.ratings.ranking import top_products, select_top_scores
from trimeter.queries import (
    clustering,
    clustering_sql,
    ratings,
    ratings_sql,
    text,
    text_sql,
)
from trimeter.sinks import tables
from trimeter.sinks.tables import MergedTable, StoredTable, read_table, save_table
from trimeter.sources.tables import SCHEMAS
from trimeter.streaming.live import LiveTable
from trimeter.streaming.ratings import StreamingTopProducts, RatingIngestion
from trimeter.streaming.words import StreamingWordCount

RATINGS_SCHEMA = "product_id string, user_id string, rating double"

RESUMABLE_QUERIES = [
    (ratings.upsert_current_ratings, ratings_sql.CURRENT_RATINGS),
    (ratings.refresh_product_scores, ratings_sql.PRODUCT_SCORES_AFTER_LOADS),
    (text.merge_word_counts, text_sql.WORD_COUNTS_WITH_MONTHS),
    (clustering.apply_label_corrections, clustering_sql.CURRENT_LABELS),
    (ratings.stream_rating_intake, ratings_sql.USER_MEANS_OF_LINES),
    (ratings.stream_top_products, ratings_sql.TOP_PRODUCTS),
    (ratings.stream_daily_product_ratings, ratings_sql.DAILY_PRODUCT_RATINGS),
    (text.stream_word_count, text_sql.WORD_COUNTS_WITH_TIMES),
    (clustering.stream_cluster_profiles, clustering_sql.CLUSTER_CENTRES_AND_COHESION),
    (clustering.stream_cluster_sample, clustering_sql.LOWEST_DRAW_SAMPLE),
    (clustering.stream_score_points, clustering_sql.LATER_POINT_SILHOUETTES),
    (ratings.stream_rater_sessions, ratings_sql.RATER_SESSIONS),
    (clustering.stream_cluster_drift_alarms, clustering_sql.DRIFT_ALARMS),
]


@contextmanager
def stopped_at(commit_number: int, after_marker: bool):
    """Inject a failure at the block's n-th commit, after the data write and just before or after the commit marker."""
    write_marker, calls = tables.write_lines, []

    def write_or_fail(*args):
        calls.append(args)
        if len(calls) < commit_number or after_marker:
            write_marker(*args)
        if len(calls) >= commit_number:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(tables, "write_lines", write_or_fail)
        yield


@pytest.mark.parametrize(
    "query, sql",
    RESUMABLE_QUERIES,
    ids=[query.__name__ for query, _ in RESUMABLE_QUERIES],
)
def test_queries_are_idempotent_across_failures_and_reruns(
    spark, awkward_dir, tmp_path, query, sql
):
    for after_marker in (False, True):
        with stopped_at(1 if after_marker else 2, after_marker):
            query(spark, awkward_dir, str(tmp_path))
    query(spark, awkward_dir, str(tmp_path))
    commits = set(tmp_path.rglob("*_commits/*"))
    assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)
    assert set(tmp_path.rglob("*_commits/*")) == commits


def test_ingestion_stores_each_line_exactly_once_after_failure(
    spark, awkward_dir, tmp_path
):
    with stopped_at(6, after_marker=True):
        ratings.stream_rating_intake(spark, awkward_dir, str(tmp_path))
    ratings.stream_rating_intake(spark, awkward_dir, str(tmp_path))
    ingestion = RatingIngestion(spark, str(tmp_path))
    assert len(ingestion.result.loads) == 3
    assert_matches_sql(ingestion.ratings.read(), ratings_sql.TYPED_RATINGS, awkward_dir)
    assert_matches_sql(
        ingestion.quarantine.read(), ratings_sql.REJECTED_RATING_LINES, awkward_dir
    )


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = SCHEMAS["doc_lines"]
    input_dir.mkdir()
    later_time = parse_utc("2025-06-01")
    earlier_time = parse_utc("2020-01-01")
    table = StreamingWordCount(spark, str(tmp_path / "live"))
    query = table.start(spark.readStream.schema(schema).parquet(str(input_dir)))

    def write_and_process_batch(file_name: str, docs: list[tuple]) -> None:
        pq.write_table(create_arrow_table(docs, schema), tmp_path / file_name)
        (tmp_path / file_name).rename(input_dir / file_name)
        query.processAllAvailable()

    try:
        write_and_process_batch(
            "first", [(1, "a a", None, later_time), (2, None, None, later_time)]
        )
        assert collect_rows(table.read()) == [("a", 2, later_time, later_time)]
        write_and_process_batch("second", [(3, "a tree", None, earlier_time)])
    finally:
        query.stop()
    assert_same_rows(
        table.read(),
        [("a", 3, earlier_time, later_time), ("tree", 1, earlier_time, earlier_time)],
    )
    assert_same_rows(table.summaries(), [(1, 2, 1, 1, 1.0), (2, 3, 2, 2, 2.5)])


def write_rating_lines(path: Path, *values: int) -> None:
    write_table(
        path,
        [(value, f"p,u,{value}", parse_utc("2025-01-01")) for value in values],
        SCHEMAS["rating_lines"],
    )


def test_replay_ingests_new_files_and_rejects_rewritten_files(spark, tmp_path):
    source_dir = tmp_path / "landing zone"

    def replay() -> list[tuple]:
        return collect_rows(
            RatingIngestion(spark, str(tmp_path / "out")).replay(
                str(source_dir), SCHEMAS["rating_lines"]
            )
        )

    write_rating_lines(source_dir / "first", 1)
    assert replay() == [("u", 1, 1.0)]
    write_rating_lines(source_dir / "second", 2)
    write_rating_lines(source_dir / "third", 6)
    assert replay() == [("u", 3, 3.0)]
    write_rating_lines(source_dir / "first", 5)
    with pytest.raises(RuntimeError, match="first has been rewritten"):
        replay()


class PassthroughTable(LiveTable):
    """Streaming table that appends each micro-batch unchanged."""

    def __init__(self, spark, folder: str):
        super().__init__(spark, folder)
        self.result = StoredTable(spark, f"{folder}/rows")

    def _update(self, batch_df, load_name):
        self.result.append(batch_df, load_name)


def test_replay_reads_table_with_many_files_in_place(spark, tmp_path):
    source_dir = tmp_path / "landing zone"
    output_dir = tmp_path / "out"

    def replay(path: str = str(source_dir)) -> list[int]:
        return sorted(
            row[0]
            for row in collect_rows(
                PassthroughTable(spark, str(output_dir)).replay(
                    path, SCHEMAS["rating_lines"]
                )
            )
        )

    for i in range(6):
        write_rating_lines(source_dir / f"part-{i}", i)
    with stopped_at(2, after_marker=False):
        replay()
    assert (
        replay() == list(range(6))
        and len(PassthroughTable(spark, str(output_dir)).result.loads) == 3
    )

    write_rating_lines(source_dir / "restored", *range(6, 5000))
    os.utime(source_dir / "restored", (1e9, 1e9))
    assert replay(f"{source_dir}/") == list(range(5000))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (output_dir / "replay").rglob("*.parquet")
        )
        == 0
    )

    with pytest.raises(ValueError, match="in place"):
        replay(str(tmp_path / "elsewhere"))
    write_rating_lines(source_dir / "part-0", 1, 2)
    with pytest.raises(RuntimeError, match="part-0 has been rewritten"):
        replay()


@pytest.mark.parametrize("n_folders", [1, 6], ids=["copied", "in_place"])
def test_replay_preserves_partition_columns(spark, tmp_path, n_folders):
    rows = [(f"feed {i % n_folders}", i) for i in range(12)]
    create_df(spark, rows, "feed string, id long").coalesce(1).write.partitionBy(
        "feed"
    ).parquet(f"{tmp_path}/in")
    assert_same_rows(
        PassthroughTable(spark, f"{tmp_path}/out").replay(
            f"{tmp_path}/in", "feed string, id long"
        ),
        rows,
    )


def test_batch_count_scales_with_input_size(spark, tmp_path):
    def count_batches(n_lines: int) -> int:
        write_rating_lines(tmp_path / f"in{n_lines}", *range(n_lines))
        table = PassthroughTable(spark, f"{tmp_path}/out{n_lines}")
        result_df = table.replay(
            f"{tmp_path}/in{n_lines}", SCHEMAS["rating_lines"], bytes_per_batch=50_000
        )
        assert result_df.count() == n_lines
        return len(table.result.loads)

    assert count_batches(5_000) == 3 and count_batches(40_000) > 6


def test_small_load_rescores_and_writes_few_rows(spark, tmp_path):
    column_exprs = (
        "string(id div 4) AS product_id",
        "string(id % 4999) AS user_id",
        "id % 5 + 1D AS rating",
    )
    history_df = spark.range(20_000).selectExpr(*column_exprs)
    load_df = create_df(spark, [("3", "7", 5.0), ("new", "8", 1.0)], RATINGS_SCHEMA)
    scores = ProductScores(spark, str(tmp_path))
    scores.apply(history_df, "history")
    scores.apply(load_df, "small")
    assert spark.read.parquet(*scores.result.folders(since=2)).count() < 20
    assert_same_rows(
        scores.read().select("product_id", "max_norm_rating"),
        max_normalized_rating(history_df.union(load_df)),
    )


def test_rescoring_only_affected_products_matches_full_recompute(
    spark, sample_dir, every_load_is_small
):
    scores_df = ratings.refresh_product_scores(spark, sample_dir)
    assert_matches_sql(scores_df, ratings_sql.PRODUCT_SCORES_AFTER_LOADS, sample_dir)


def test_score_updates_when_only_user_mean_changes(
    spark, tmp_path, every_load_is_small
):
    scores = ProductScores(spark, str(tmp_path))
    scores.apply(
        create_df(
            spark,
            [("a", "u", 5.0), ("b", "u", 1.0), ("still", "v", 2.0)],
            RATINGS_SCHEMA,
        ),
        "first",
    )
    scores.apply(create_df(spark, [("c", "u", 6.0)], RATINGS_SCHEMA), "second")
    expected = [
        ("a", 1, 1.0, "second"),
        ("b", 1, -3.0, "second"),
        ("c", 1, 2.0, "second"),
        ("still", 1, 0.0, "first"),
    ]
    assert_same_rows(scores.read(), expected)


@pytest.mark.parametrize(
    "is_live, lagging",
    [
        (False, "users"),
        (False, "pairs"),
        (False, "scores"),
        (True, "users"),
        (True, "shortlist"),
    ],
)
def test_retry_completes_partially_committed_load(
    spark, tmp_path, monkeypatch, is_live, lagging
):
    loads = {
        "first": [("a", "u", 5.0), ("b", "u", 1.0), ("b", "v", 2.0)],
        "stopped": [("c", "u", 6.0), ("a", "v", 9.0)],
        "last": [("c", "v", 8.0), ("d", "u", 0.0)],
    }
    write_marker = tables.write_lines

    def write_unless_lagging(session, path, lines):
        if f"/{lagging}/_" in path:
            raise OSError("stopped by the test")
        write_marker(session, path, lines)

    def apply_load(load_name: str):
        table = (
            StreamingTopProducts(spark, str(tmp_path), 4)
            if is_live
            else ProductScores(spark, str(tmp_path))
        )
        assert not table.has_applied(load_name)
        table.apply(create_df(spark, loads[load_name], RATINGS_SCHEMA), load_name)
        return table.read().select("product_id", "max_norm_rating")

    apply_load("first")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(tables, "write_lines", write_unless_lagging)
        apply_load("stopped")
    assert_same_rows(apply_load("stopped"), [("a", 3.5), ("b", -3.0), ("c", 2.0)])
    assert_same_rows(
        apply_load("last"), [("a", 8 / 3), ("b", -2.0), ("c", 3.0), ("d", -3.0)]
    )


def test_monthly_loads_can_defer_incomplete_month(spark, tmp_path):
    docs_df = create_df(
        spark,
        [
            (1, "a", None, parse_utc("2024-12-31")),
            (2, "a", None, parse_utc("2025-01-01")),
        ],
        SCHEMAS["doc_lines"],
    )
    table = WordCounts(spark, str(tmp_path))
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    complete_months_df = apply_monthly_loads(
        table, docs_df, "arrived_at", before=date(2025, 1, 15)
    )
    assert collect_rows(complete_months_df) == [("a", 1, 1, december, december)]
    assert collect_rows(apply_monthly_loads(table, docs_df, "arrived_at")) == [
        ("a", 2, 2, december, january)
    ]
    with pytest.raises(RuntimeError, match="2024-12-01 has gained rows"):
        apply_monthly_loads(table, docs_df.union(docs_df), "arrived_at")


def test_failed_save_keeps_previous_version_and_deletes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    save_table(spark.range(3), path)
    with stopped_at(1, after_marker=False):
        save_table(spark.range(50), path)
    assert read_table(spark, path).count() == 3
    assert save_table(spark.range(5), path).count() == 5
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 5
    (superseded_dir,) = tmp_path.glob("_table.superseded-*")
    assert pq.read_table(superseded_dir).num_rows == 3
    with pytest.raises(FileExistsError, match="not a table that was saved"):
        save_table(spark.range(1), str(tmp_path))


def test_upsert_table_compaction_limits_folder_count_and_full_rewrites(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    increments_df = spark.range(2).withColumn("n", lit(1))
    folder_counts = []
    for load_number in range(1, 13):
        table.merge(increments_df, f"load-{load_number}")
        table.merge(increments_df, "load-1")
        assert_same_rows(table.read(), [(0, load_number), (1, load_number)])
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    with pytest.raises(ValueError, match="merged on reading"):
        read_table(spark, str(tmp_path))


def test_concurrent_writers_are_detected(spark, tmp_path):
    for load_name, table in {
        "a": StoredTable(spark, str(tmp_path)),
        "b": StoredTable(spark, str(tmp_path)),
    }.items():
        table.append(spark.range(1), load_name)
    with pytest.raises(RuntimeError, match="two writers"):
        read_table(spark, str(tmp_path))


@pytest.mark.parametrize("top_t, shortlist", [(1, 1), (1, 2), (2, 3), (5, 3)])
def test_top_products_are_exact_for_any_shortlist_size(
    spark, tmp_path, monkeypatch, top_t, shortlist
):
    monkeypatch.setattr(
        "trimeter.operators.ratings.ranking.SHORTLISTED_USERS", shortlist
    )
    loads = [
        [
            ("z", "u", 5.0),
            ("y", "u", 5.0),
            ("low", "u", -1.0),
            ("x", "v", 4.0),
            ("low", "v", 2.0),
        ],
        [("a", "almost", 4.9999996), ("low", "almost", 1.0)],
        [("z", "u", 5.0)] * 30 + [("a", "almost", 4.0)] * 30,
    ]
    table = StreamingTopProducts(spark, str(tmp_path), top_t)
    for load_number, rows in enumerate(loads, 1):
        table.apply(create_df(spark, rows, RATINGS_SCHEMA), f"load-{load_number}")
        cumulative_df = create_df(spark, sum(loads[:load_number], []), RATINGS_SCHEMA)
        expected = collect_rows(
            select_top_scores(max_normalized_rating(cumulative_df), top_t)
        )
        assert_same_rows(table.read(), expected)
        assert_same_rows(top_products(cumulative_df, top_t), expected)


def test_invalid_load_name_and_missing_table_raise_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="load's name"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
