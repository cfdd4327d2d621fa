"""Tests for phrase counting and collocation scoring. All texts are synthetic."""

import logging
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from trimeter.llm import queries, queries_sql
from trimeter.llm.collocations import find_collocations, score_phrases
from trimeter.llm.frequent_phrases import (
    count_candidate_phrases,
    frequent_phrases,
    split_into_signed_batches,
)


def reference_phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count all n-grams of up to ``max_words`` words per language. The empty phrase holds the total word count."""
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, per_language: int
) -> list[tuple]:
    counts = reference_phrase_counts(rows, 4)
    by_language = {}
    candidates = {
        (lang, words): n
        for (lang, words), n in counts.items()
        if len(words) > 1 and n >= min_count
    }
    padded = {key: f" {' '.join(key[1])} " for key in candidates}
    for (lang, words), n in candidates.items():
        containing_phrases = (
            key
            for key in candidates
            if key[0] == lang and key[1] != words and padded[lang, words] in padded[key]
        )
        if all(100 * candidates[key] < 80 * n for key in containing_phrases):
            splits = (
                (
                    split_at,
                    counts[lang, words[:split_at]],
                    counts[lang, words[split_at:]],
                )
                for split_at in range(1, len(words))
            )
            min_score_split = min(
                (2_000_000 * n // (left + right), split_at, left, right)
                for split_at, left, right in splits
            )
            by_language.setdefault(lang, []).append(
                (" ".join(words), n, *min_score_split)
            )
    return [
        (lang, *row, rank, counts[lang, ()])
        for lang, collocations in by_language.items()
        for rank, row in enumerate(
            sorted(collocations, key=lambda row: (-row[2], -row[1], row[0].encode()))[
                :per_language
            ],
            1,
        )
    ]


def generate_phrase_rows() -> list[tuple]:
    rng = random.Random(8)
    phrases = [
        "New York",
        "new york city hall",
        "É la",
        "é la",
        "￮ x",
        "😀 x",
        "a a a a a",
        "of",
        "the",
        "b\xa0c d",
    ]
    separators = [" "] * 9 + ["\t", "  ", ". ", ",", "\r\n", "?!"]
    texts = [
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(30))
        for _ in range(40)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "en", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    return (
        rows
        + rows[:3]
        + [(*row, "en") for row in EDGE_CASE_ROWS if len(row[1] or "") < 9000]
        + [(9, None, "mute")]
    )


@pytest.mark.parametrize(
    "sample_share, max_words", [(1e-9, 4), (0.3, 3), (1, 5), (0.5, 1)]
)
def test_counts_are_independent_of_sample_share(spark, sample_share, max_words):
    result_df = frequent_phrases(
        documents(spark, generate_phrase_rows()), 5, max_words, sample_share
    )
    counts = reference_phrase_counts(generate_phrase_rows(), max_words)
    assert_same_rows(
        result_df,
        [(lang, " ".join(words), n) for (lang, words), n in counts.items() if n >= 5],
    )


@pytest.mark.parametrize("sample_share, n_passes", [(1e-9, 4), (1, 1)])
def test_passes_repeat_until_negative_border_has_no_frequent_phrase(
    spark, caplog, sample_share, n_passes
):
    docs = documents(spark, [(1, "one two three four. " * 60_000)])
    with caplog.at_level(logging.INFO, "trimeter.llm.frequent_phrases"):
        actual = collect_rows(find_collocations(docs, sample_share=sample_share))
    assert actual == [
        ("en", "one two three four", 60_000, 1_000_000, 1, 60_000, 60_000, 1, 240_000)
    ]
    assert len(caplog.records) == n_passes


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé😀   \t.\n", max_size=60), min_size=1, max_size=3),
    st.integers(0, 5),
    st.integers(1, 30),
)
def test_signed_batch_counts_sum_to_full_text_counts(texts, max_words, max_bytes):
    actual = Counter()
    for batch, sign in split_into_signed_batches(
        pa.record_batch({"text": texts, "lang": ["en"] * len(texts)}),
        max_words,
        max_bytes,
    ):
        for columns in count_candidate_phrases(batch, [], max_words):
            for key, count, _ in collect_rows(
                pa.table(columns, ["key", "count", "hash"])
            ):
                actual["en", tuple(key.removesuffix(".0en").split())] += sign * count
    assert actual == reference_phrase_counts(
        [(0, text, "en") for text in texts], max_words
    )


def test_counts_long_unpunctuated_text_across_slices(spark):
    text = "Going rounder forever " * 250_000
    n = 250_000
    batch_sizes = [
        batch.nbytes
        for batch, _ in split_into_signed_batches(
            pa.record_batch({"text": [text], "lang": ["en"]}), 2, 100_000
        )
    ]
    assert max(batch_sizes) < 100_100
    word_counts = [("", 3 * n), ("going", n), ("rounder", n), ("forever", n)]
    bigram_counts = [
        ("going rounder", n),
        ("rounder forever", n),
        ("forever going", n - 1),
    ]
    assert_same_rows(
        frequent_phrases(documents(spark, [(1, text)]), 1, 2).drop("lang"),
        word_counts + bigram_counts,
    )


def test_collocations_match_brute_force_on_edge_case_rows(spark, either_plan):
    result_df = find_collocations(
        documents(spark, generate_phrase_rows(), clashing=True),
        min_count=4,
        per_language=25,
    )
    expected = reference_collocations(generate_phrase_rows(), 4, 25)
    assert_same_rows(result_df, expected)
    assert {row[0] for row in expected} == {"en", "", "und"} and len(expected) > 60


def test_supports_arbitrary_language_names(spark):
    languages = ["", ".", "1", "en.US ", " 0\n.é"]
    result_df = frequent_phrases(
        documents(spark, [(1, "1 0", lang) for lang in languages]), 1, 2, sample_share=1
    )
    counts = {"": 2, "1": 1, "0": 1, "1 0": 1}
    assert_same_rows(
        result_df,
        [(lang, phrase, n) for lang in languages for phrase, n in counts.items()],
    )


def test_scores_are_exact_beyond_64_bits(spark):
    max_long = 2**63 - 1
    counts = [
        ("a", max_long),
        ("b", max_long),
        ("a b", max_long - 1),
        ("c", max_long),
        ("b c", max_long),
        ("a b c", max_long // 5 * 4),
    ]
    result_df = score_phrases(
        create_df(
            spark,
            [("en", *row) for row in counts],
            "lang string, phrase string, count long",
        )
    )
    assert_same_rows(
        result_df.select("phrase", "score"),
        [("a b", 999_999), ("b c", 1_000_000), ("a b c", 799_999)],
    )


def test_handles_empty_input_and_rejects_invalid_sample_share(spark):
    assert find_collocations(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="sample_share"):
        find_collocations(documents(spark, []), sample_share=0)


def test_top_collocations_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.top_collocations(spark, medium_dir),
        queries_sql.TOP_COLLOCATIONS,
        medium_dir,
    )
