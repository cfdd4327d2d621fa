import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    thorough_settings,
    edge_case_texts,
)
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries
from trimeter.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
)
from trimeter.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="module")
def counter(byte_bpe):
    return PrefixCounter(read_tokenizer(byte_bpe))


@thorough_settings
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=3))
@example(texts=["we're\n\nhere \xa0\xa0now <|endoftext|>!", "-" * 150, "a" * 40])
def test_counts_match_encoding_each_prefix_separately(counter, byte_bpe, texts):
    expected = [
        [len(reference_token_ids(byte_bpe, text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_and_empty_input(spark, byte_bpe):
    counts_df = prefix_token_counts(
        documents(spark, EDGE_CASE_ROWS, clashing=True), byte_bpe
    )
    counts_col = col("counts")
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference_token_ids(byte_bpe, text)),
            len(reference_token_ids(byte_bpe, text[:33])),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(
        counts_df.select(
            "doc_id",
            "n_bytes",
            total_tokens(counts_col),
            tokens_in_prefix(counts_col, 33),
        ),
        expected,
    )
    assert prefix_token_counts(documents(spark, []), byte_bpe).collect() == []


def test_longest_prefix_handles_non_monotonic_counts(spark):
    rows = [([0, 1, 2, 3, 1, 4], budget) for budget in (-1, 0, 1, 3, 4)]
    budgets_df = create_df(spark, rows, "counts array<int>, budget int")
    result_df = budgets_df.select(
        "budget", longest_prefix_within(col("counts"), col("budget"))
    )
    assert_same_rows(result_df, [(-1, None), (0, 0), (1, 4), (3, 4), (4, 5)])


def test_rejects_normalizing_tokenizer(word_bpe):
    with pytest.raises(ValueError, match="neither normalizes"):
        PrefixCounter(read_tokenizer(word_bpe))


def test_query_matches_reference_tokenizer(spark, sample_dir, byte_bpe):
    texts = dict(
        collect_rows(
            queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
        )
    )
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in collect_rows(
        queries.token_budget_report(spark, sample_dir)
    ):
        text = texts.pop(doc_id)
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(reference_token_ids(byte_bpe, text)),
            n_tokens > 512,
        )
        assert len(reference_token_ids(byte_bpe, text[:prefix_length])) <= 512
        assert (
            prefix_length == len(text)
            or len(reference_token_ids(byte_bpe, text[: prefix_length + 1])) > 512
        )
    assert not texts
