import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    reference_token_ids,
    generate_prose,
    thorough_settings,
    edge_case_texts,
)
from trimeter.llm import batches
from trimeter.llm.tokens import LibraryEncoder
from trimeter.llm.vocabulary import Vocabulary, read_tokenizer
from trimeter.llm.words import WordCache


@pytest.fixture(scope="module")
def encoder(either_bpe):
    return LibraryEncoder(read_tokenizer(either_bpe))


def test_slice_batch_limits_bytes_without_splitting_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["aaaa", None, "bbbbbb", "c" * 35, "", "d"]})
    assert [part.num_rows for part in batches.slice_batch(batch)] == [3, 1, 2]
    assert list(batches.slice_batch(batch[:0])) == []
    list_batch = pa.record_batch(
        {
            "texts": [
                ["x" * 99],
                ["aa", "aa"],
                None,
                ["bbb", None, "bbb"],
                ["c" * 35],
                [],
                ["d"],
            ]
        }
    )
    assert [part.num_rows for part in batches.slice_batch(list_batch[1:])] == [3, 1, 2]


@thorough_settings
@given(st.lists(st.integers(0, 4), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    input_batches = pa.table({"key": keys}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(iter(input_batches), "key")
    ]
    assert sum(keys_per_batch, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in keys_per_batch
    ) == len(set(keys))


@pytest.mark.parametrize("max_bytes", [1, 2000, 1 << 20])
def test_word_cache_is_correct_regardless_of_eviction(max_bytes):
    cache = WordCache(
        lambda words: pa.array([word.upper().encode() for word in words]),
        np.uint8,
        max_bytes,
    )
    for seed in range(5):
        texts = ["", generate_prose(seed), "  ", generate_prose(0)]
        expanded = batches.to_binary(*cache.expand(pa.array(texts)))
        assert expanded.to_pylist() == [text.upper().encode() for text in texts]


@thorough_settings
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoder, either_bpe, texts):
    ids = batches.to_lists(*encoder.encode(pa.array(texts), end_id=2))
    assert ids.to_pylist() == [
        reference_token_ids(either_bpe, text) + [2] for text in texts
    ]


def test_nonstandard_tokenizer_falls_back_to_full_text_encoding(byte_bpe):
    spec = json.loads(read_tokenizer(byte_bpe))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = LibraryEncoder(json.dumps(spec)).encode(pa.array(["one, two"]), end_id=0)
    assert ids.tolist() == reference_token_ids(byte_bpe, " one, two") + [0]
    with pytest.raises(ValueError, match="plain BPE"):
        Vocabulary(json.dumps(spec))
