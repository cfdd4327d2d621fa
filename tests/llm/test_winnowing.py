import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    thorough_settings,
)
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries, winnowing
from trimeter.llm.winnowing import (
    K,
    WINDOW,
    fingerprint,
    fingerprint_documents,
    matching_positions,
    jaccard_similarity,
    winnow,
)

small_alphabet_texts = st.text("ab😀", max_size=60)


def reference_gram_hash(gram: str) -> int:
    """Compute the polynomial hash of the code points from scratch, then mix it into a signed 64-bit integer."""
    value = (
        sum(
            ord(char) * 0x9E3779B97F4A7C15**position
            for position, char in enumerate(gram)
        )
        % 2**64
    )
    return ((value ^ value >> 32) * 0xD6E8FEB86659FD93 + 2**63) % 2**64 - 2**63


def reference_winnowing(text: str, k: int = K, window: int = WINDOW) -> dict:
    hashes = [
        reference_gram_hash(text[start : start + k])
        for start in range(len(text) - k + 1)
    ]
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    selected_positions = sorted(
        {
            min(reversed(positions), key=hashes.__getitem__)
            for positions in windows
            if positions
        }
    )
    return {
        "hashes": [hashes[position] for position in selected_positions],
        "positions": selected_positions,
    }


@thorough_settings
@given(
    st.text("ab😀", min_size=4, max_size=60),
    st.integers(1, 4),
    st.integers(1, 9),
    st.sampled_from([1, 7, 1000]),
)
def test_winnow_selects_rightmost_minimum_of_each_window(text, k, window, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "BLOCK", block_size)
        hashes, positions = winnow(text, k, window)
    assert {
        "hashes": hashes.tolist(),
        "positions": positions.tolist(),
    } == reference_winnowing(text, k, window)


@thorough_settings
@given(
    small_alphabet_texts,
    small_alphabet_texts,
    st.text("ab😀", min_size=10, max_size=10),
    small_alphabet_texts,
)
def test_shared_passage_of_guaranteed_length_matches_at_same_offset(
    left_prefix, right_prefix, passage, left_suffix
):
    def get_passage_fingerprints(prefix: str, suffix: str) -> set:
        hashes, positions = winnow(prefix + passage + suffix, k=4, window=7)
        return {
            entry
            for entry in zip(hashes, positions - len(prefix))
            if 0 <= entry[1] <= 6
        }

    assert get_passage_fingerprints(
        left_prefix, left_suffix
    ) & get_passage_fingerprints(right_prefix, "")


def test_fingerprints_edge_case_rows(spark):
    result_df = fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS + [(9, "tiny")], clashing=True)
    )
    expected = [
        (doc_id, *(array.tolist() for array in winnow(text or "", K, WINDOW)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected.append((9, winnow("tiny", K, WINDOW)[0].tolist(), [0]))
    assert (-3, [], []) in expected
    assert_same_rows(result_df.select("doc_id", "fingerprint.*"), expected)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_jaccard_similarity_and_matching_positions(spark):
    text = generate_prose(1, 600)
    other_text = generate_prose(2, 600)
    pairs = [
        (text, text),
        (text, other_text[:999] + text[: len(text) // 2]),
        (text, other_text),
        (None, ""),
        (text, None),
    ]
    pairs_df = create_df(spark, pairs, "one string, two string")
    left = col("one")
    right = col("two")
    fingerprints_df = pairs_df.withColumns(
        {"one": fingerprint(left), "two": fingerprint(right)}
    )
    identical, half_overlap, unrelated, both_empty, one_empty = collect_rows(
        fingerprints_df.select(
            jaccard_similarity(left, right), matching_positions(left, right)
        )
    )
    assert (
        identical[0] == both_empty[0] == 1
        and 0.3 < half_overlap[0] < 0.5
        and unrelated == one_empty == (0, [])
    )
    assert {
        match["other_position"] - match["position"] for match in half_overlap[1]
    } == {999}


def test_revision_report_matches_brute_force(spark):
    text = generate_prose(1) + " é😀"
    other_text = generate_prose(2)
    rows = [
        (1, text, text[:400] + other_text[:300], other_text),
        (1, text, text, text[9:]),
        (None, None, "", text),
    ]
    rows += [(2, "ab" * 99, "ba" * 20, None)]
    expected = []
    for doc_id, *versions in rows:
        original_fp, edited_fp, next_fp = (
            reference_winnowing(version or "") for version in versions
        )
        digest_inputs = [
            versions[1],
            *(json.dumps(fp, separators=",:") for fp in (original_fp, edited_fp)),
        ]
        hashes, *other_hash_sets = (
            set(fp["hashes"]) for fp in (original_fp, edited_fp, next_fp)
        )
        similarities = [
            (
                len(hashes & other_hashes) / len(hashes | other_hashes)
                if hashes | other_hashes
                else 1.0
            )
            for other_hashes in other_hash_sets
        ]
        digests = [sha256(value.encode()).hexdigest() for value in digest_inputs]
        expected.append(
            (
                doc_id,
                len(versions[0] or ""),
                *digests,
                *similarities,
                len(original_fp["hashes"]),
            )
        )
    revisions = create_df(
        spark, rows, "doc_id long, text string, edited string, next_text string"
    )
    assert_same_rows(queries.revision_report(revisions), expected)
