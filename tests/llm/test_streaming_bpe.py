import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    library,
    reference_token_ids,
    texts_with_runs,
    thorough_settings,
    unpack_token_ids,
)
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries
from trimeter.llm.streaming_bpe import (
    Codec,
    StreamingDecoder,
    StreamingEncoder,
    decode_documents,
    encode_documents,
)
from trimeter.llm.vocabulary import BYTE_TO_UNICODE, read_tokenizer


@pytest.fixture(scope="module")
def codec(either_bpe):
    return Codec(read_tokenizer(either_bpe))


@thorough_settings
@given(text=texts_with_runs, size=st.sampled_from([1, 2, 3, 7, 200, 10_000]))
def test_chunked_encoding_matches_reference_tokenizer(codec, either_bpe, text, size):
    encoder = StreamingEncoder(codec)
    encoded_chunks = [
        encoder.feed(text[start : start + size]) for start in range(0, len(text), size)
    ]
    assert unpack_token_ids(
        b"".join(encoded_chunks) + encoder.feed("", final=True)
    ) == reference_token_ids(either_bpe, text)
    assert encoder.held == 0


@thorough_settings
@given(
    ids=st.lists(
        st.integers(90, 260)
        | st.integers(0, 51_000)
        | st.sampled_from([49_407, 50_256]),
        max_size=12,
    )
)
def test_incremental_decoding_matches_reference_tokenizer(codec, either_bpe, ids):
    decoder = StreamingDecoder(codec)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
        [], final=True
    )
    assert text == library(either_bpe).decode(ids, skip_special_tokens=False)


def test_very_long_word_is_encoded_in_constant_memory(codec, either_bpe):
    word = "".join(random.Random(1).choices("etaoinshré中", k=20_000))
    encoder = StreamingEncoder(codec)
    ids = b""
    for start in range(0, len(word), 100):
        ids += encoder.feed(word[start : start + 100])
        assert encoder.held <= codec.window
    assert unpack_token_ids(ids + encoder.feed("", final=True)) == reference_token_ids(
        either_bpe, word
    )


def test_lookahead_covers_chained_merges(byte_bpe):
    # Later letters have higher merge priority, so the last letter determines how all earlier ones are paired.
    spec = json.loads(read_tokenizer(byte_bpe))
    letters = "abcdefghij"
    merges = list(pairwise(letters))[::-1]
    vocab = {
        token: token_id
        for token_id, token in enumerate(BYTE_TO_UNICODE + list(map("".join, merges)))
    }
    codec = Codec(
        json.dumps(
            spec
            | {
                "added_tokens": [],
                "model": spec["model"] | {"vocab": vocab, "merges": merges},
            }
        )
    )
    assert (
        unpack_token_ids(codec.encode(letters))[0] == vocab["ab"]
        and unpack_token_ids(codec.encode(letters[:-1]))[0] == vocab["a"]
    )
    assert codec.lookahead == 9 and codec.stable_ids(b"abcdefghi") == (
        b"",
        b"abcdefghi",
    )


def test_encodes_and_decodes_edge_case_rows(spark, either_bpe):
    encoded = collect_rows(
        encode_documents(documents(spark, EDGE_CASE_ROWS, clashing=True), either_bpe)
    )
    expected = [
        (doc_id, reference_token_ids(either_bpe, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(doc_id, unpack_token_ids(ids)) for doc_id, ids in encoded], expected
    )
    decoded = decode_documents(
        create_df(spark, encoded + [(0, None)], "doc_id long, ids binary").coalesce(1),
        either_bpe,
    )
    assert_same_rows(
        decoded,
        [(doc_id, library(either_bpe).decode(ids, False)) for doc_id, ids in expected]
        + [(0, "")],
    )
    assert encode_documents(documents(spark, []), either_bpe).collect() == []


def test_decode_as_text_converts_end_of_word_markers_to_spaces(word_bpe):
    codec = Codec(read_tokenizer(word_bpe))
    assert (
        codec.decode(codec.encode("Grüße,\nWELT 😀"), as_text=True)
        == "grüße , welt 😀 "
    )


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir, word_bpe):
    expected = []
    for doc_id, text, *_ in collect_rows(queries.read_corpus_table(spark, sample_dir)):
        ids = reference_token_ids(word_bpe, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library(word_bpe).decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
