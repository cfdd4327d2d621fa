import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    parametrize_tables,
    collect_rows,
    run_sql,
)
from trimeter.operators.text import counts, overlap, sketches
from trimeter.operators.text.separation import vocabulary_silhouette
from trimeter.operators.text.statistics import corpus_summary, document_word_stats
from trimeter.queries import text as queries
from trimeter.queries import text_sql
from trimeter.queries.common_sql import utc_month


def create_docs_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def create_feed_docs_df(spark, docs):
    return create_df(
        spark,
        [(index, *doc) for index, doc in enumerate(docs)],
        "doc_id bigint, feed string, text string",
    )


def test_average_length_ignores_frequency_and_is_truncated(spark):
    assert collect_rows(
        corpus_summary(create_docs_df(spark, ["a a a", "a tree", None]))
    ) == [(3, 2, 2, 2.5)]
    assert collect_rows(corpus_summary(create_docs_df(spark, [None, "  "]))) == [
        (2, 0, None, None)
    ]


def test_word_stats_count_every_word_of_long_document(spark):
    text = " ".join(f"w{index % 50_000}" for index in range(100_000)) + " w7"
    assert collect_rows(document_word_stats(create_docs_df(spark, [text]))) == [
        (0, 100_001, 50_000, 5, "w7")
    ]


@pytest.mark.parametrize("buckets", [1, 4, 7])
def test_partial_counts_sum_to_total_and_spread_hot_word_across_buckets(spark, buckets):
    texts = [f"the the the w{index % 40}" for index in range(1000)] + [None, "", " "]
    actual = {
        word: rest
        for word, *rest in collect_rows(
            counts.word_count_with_partials(create_docs_df(spark, texts), buckets)
        )
    }
    assert {word: n for word, (n, _) in actual.items()} == {
        "the": 3000,
        "": 1,
        **{f"w{i}": 25 for i in range(40)},
    }
    assert all(
        len(partials) == buckets and sum(partials) == n
        for n, partials in actual.values()
    )
    assert all(
        partial_count > 0 and partial_count % 3 == 0
        for partial_count in actual["the"][1]
    )


@pytest.mark.parametrize(
    "count",
    [
        counts.word_count_salted,
        counts.word_count_random_groups,
        counts.word_count_with_partials,
    ],
)
def test_buckets_must_be_positive(spark, count):
    with pytest.raises(ValueError, match="buckets"):
        count(create_docs_df(spark, []), 0)


@pytest.mark.parametrize("n_feeds", [3, 40])
def test_vocabulary_silhouette_matches_brute_force(spark, n_feeds):
    rng = np.random.default_rng(5)
    labels = np.arange(90) % n_feeds
    documents = [
        rng.integers(label, label + 5, rng.integers(1, 12)) for label in labels
    ]
    vectors = np.array(
        [np.bincount(document, minlength=n_feeds + 5) for document in documents]
    )
    expected_scores = brute_force.silhouette_scores(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), labels
    )
    docs = [
        (str(label), " ".join(map(str, document)))
        for label, document in zip(labels, documents)
    ]
    result_df = vocabulary_silhouette(
        create_feed_docs_df(spark, [*docs, (None, "1 2"), ("0", None), ("mute", "  ")]),
        "feed",
    )
    expected = [
        (str(feed), int((labels == feed).sum()), expected_scores[labels == feed].mean())
        for feed in range(n_feeds)
    ]
    assert_same_rows(result_df, expected)


def test_vocabulary_silhouette_is_zero_for_identical_feeds_and_null_for_single_feed(
    spark,
):
    docs = [("x", "a b b c"), ("x", "a b b c"), ("x", "a b b c"), ("y", "c b a b")]
    assert_same_rows(
        vocabulary_silhouette(create_feed_docs_df(spark, docs), "feed"),
        [("x", 3, 0.0), ("y", 1, 0.0)],
    )
    assert collect_rows(
        vocabulary_silhouette(create_feed_docs_df(spark, docs[:3]), "feed")
    ) == [("x", 3, None)]


@parametrize_tables("large_dir", "awkward_dir", "empty_dir")
def test_vocabulary_estimates_are_within_five_percent(spark, monkeypatch, tables):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    monthly_sql = f"""
        SELECT {utc_month("arrived_at")} AS month, count(DISTINCT doc_id), list(DISTINCT word)
        FROM doc_lines LEFT JOIN ({text_sql.TERM_FREQUENCIES}) USING (doc_id) GROUP BY month ORDER BY month"""
    estimates, cumulative_words = (
        sorted(collect_rows(queries.approx_vocabulary_size(spark, tables))),
        set(),
    )
    for estimate, (month, n_documents, words) in zip(
        estimates, collect_rows(run_sql(monthly_sql, tables)), strict=True
    ):
        monthly_words = set(words) - {None}
        cumulative_words |= monthly_words
        assert estimate == (
            month,
            n_documents,
            *(
                pytest.approx(len(x), rel=0.05)
                for x in (monthly_words, cumulative_words)
            ),
        )


@parametrize_tables("large_dir", "awkward_dir", "empty_dir")
def test_approx_frequent_words_finds_all_heavy_hitters_within_error_bound(
    spark, monkeypatch, tables
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    exact_counts = Counter(dict(collect_rows(run_sql(text_sql.WORD_COUNTS, tables))))
    actual = collect_rows(queries.approx_frequent_words(spark, tables))
    assert {word for word, _, _ in actual} >= {
        word for word, n in exact_counts.items() if n >= 0.001 * exact_counts.total()
    }
    for word, estimate, total in actual:
        assert total == exact_counts.total() and exact_counts[word] >= 0.0008 * total
        assert abs(estimate - exact_counts[word]) <= math.ceil(0.0001 * total)


@parametrize_tables("sample_dir", "awkward_dir", "empty_dir")
def test_vocabulary_overlap_is_exact_within_sketch_capacity(spark, tables, monkeypatch):
    monkeypatch.setattr(overlap, "SKETCHES_PER_BLOCK", 2)
    assert_matches_sql(
        queries.approx_vocabulary_overlap(spark, tables),
        text_sql.EXACT_VOCABULARY_OVERLAP,
        tables,
    )


def test_large_vocabulary_overlap_from_merged_sketches_is_within_four_standard_errors(
    spark,
):
    vocabularies = {
        "a": range(900_000),
        "b": range(600_000, 1_000_000),
        "c": range(899_000, 902_000),
        "d": range(-9, 0),
    }
    docs_df = spark.createDataFrame(
        [(feed, words.start, words.stop) for feed, words in vocabularies.items()]
    )
    docs_df = docs_df.selectExpr(
        "_1 AS feed", "explode(sequence(_2, _3 - 1)) AS id"
    ).selectExpr("*", "string(id) AS text")
    first_df, second_df = (
        overlap.vocabulary_sketches(docs_df.filter(f"id % 3 != {remainder}"), "feed")
        for remainder in (0, 1)
    )
    actual = collect_rows(
        overlap.compare_sketches(
            overlap.union_sketches(first_df.union(second_df), "feed"), "feed"
        )
    )
    assert len(actual) == 6
    for *feeds, n_shared, n_left_only, n_right_only in actual:
        left, right = (set(vocabularies[feed]) for feed in feeds)
        for estimate, words in (
            (n_shared, left & right),
            (n_left_only, left - right),
            (n_right_only, right - left),
        ):
            assert abs(estimate - len(words)) <= 4 * math.sqrt(
                len(words) * len(left | right) / 2**overlap.LOG_HASHES
            )
