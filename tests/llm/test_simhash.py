import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    thorough_settings,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows
from trimeter.llm import queries, simhash
from trimeter.llm.golay import fuzzy_keys, nearby_indices
from trimeter.llm.hamming_links import covering_masks, find_hamming_edges
from trimeter.llm.simhash import (
    drop_near_duplicates,
    fingerprint_hex,
    find_near_duplicate_groups,
)
from trimeter.plans.scratch import working_tables


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: [] for node in nodes}
    components = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def components_within_distance(fingerprints, distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
        ),
    )


def reference_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = components_within_distance([value for _, value in fingerprints], 4)
    doc_groups = sorted(
        (doc_id, groups[value]) for doc_id, value in fingerprints if doc_id is not None
    )
    min_id_by_group = {group: doc_id for doc_id, group in reversed(doc_groups)}
    return [
        (doc_id, f"{value:016x}", min_id_by_group.get(groups[value]))
        for doc_id, value in fingerprints
    ]


@thorough_settings
@given(st.text("aBÉ \n\v\xa0", max_size=40), st.sampled_from([2, 1000]))
def test_simhash_matches_reference(text, hashes_per_count):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "HASHES_PER_COUNT", hashes_per_count)
        assert simhash.simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_word_has_one_or_six_nearby_codewords_including_nearest_codeword_of_each_neighbour():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    nearby = nearby_indices(words)
    assert set((nearby >= 0).sum(axis=1)) == {1, 6}
    assert all(
        (nearby_indices(words ^ 1 << bit)[:, :1] == nearby).any(axis=1).all()
        for bit in range(23)
    )


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_neighbours_share_a_home_bucket_key(distance):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    neighbours = fingerprints ^ (
        1 << rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :distance]
    ).sum(axis=1)
    keys_by_fingerprint = {}
    for key, fingerprint, is_home in zip(
        *(
            array.tolist()
            for array in fuzzy_keys(
                np.concatenate([fingerprints, neighbours]), distance
            )
        )
    ):
        keys_by_fingerprint.setdefault(fingerprint, {})[key] = is_home
    for left, right in zip(
        map(keys_by_fingerprint.get, fingerprints),
        map(keys_by_fingerprint.get, neighbours),
    ):
        assert any(left[key] or right[key] for key in left.keys() & right.keys())


@pytest.mark.parametrize("distance", range(5))
def test_every_bit_difference_is_disjoint_from_some_covering_mask(distance):
    masks = np.array(covering_masks(distance)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert (
        np.any([differences & mask == 0 for mask in masks], axis=0).all()
        and np.bitwise_count(masks).min() >= 32
    )


def test_dense_cluster_matches_all_pairs_components_with_few_edges(spark):
    rng = np.random.default_rng(6)
    is_flipped = rng.random((6000, 64)) < np.where(np.arange(64) % 3, 0.02, 0.25)
    values = np.unique(np.packbits(is_flipped, axis=1).view(np.int64))
    neighbour_lists = (
        values[np.bitwise_count((values ^ value).view(np.uint64)) <= 4].tolist()
        for value in values
    )
    pairs = [
        (src, dst)
        for src, neighbours in zip(values.tolist(), neighbour_lists)
        for dst in neighbours
        if src < dst
    ]
    with working_tables(spark) as store:
        fingerprints_df = create_df(
            spark, [(value,) for value in values.tolist()], "fingerprint long"
        )
        edges = find_hamming_edges(fingerprints_df, 4, store)
        assert "mask" in get_physical_plan(edges)
        edges = collect_rows(edges)
    assert reference_components(values.tolist(), edges) == reference_components(
        values.tolist(), pairs
    ) and len(edges) < 8 * len(values)


def test_splitting_oversized_buckets_preserves_components(spark, either_plan):
    rng = random.Random(5)
    # Build a cluster of fingerprints that share one full segment, plus a random walk starting from it.
    centre = rng.getrandbits(62)
    values = [
        centre ^ sum(1 << bit for bit in rng.sample(range(22, 62), 5))
        for _ in range(120)
    ]
    for _ in range(40):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(62), rng.choice([4, 4, 4, 5])))
        )
    with working_tables(spark) as store:
        edges = collect_rows(
            find_hamming_edges(
                create_df(
                    spark, [(value,) for value in set(values)], "fingerprint long"
                ),
                4,
                store,
            )
        )
    expected = components_within_distance(values, 4)
    assert (
        reference_components(values, edges) == expected
        and 5 < len(set(expected.values())) < 100
    )


def test_edge_case_rows_match_reference(spark):
    groups = find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS, clashing=True))
    assert_same_rows(
        groups.withColumn("fingerprint", fingerprint_hex("fingerprint")),
        reference_simhash_dedup(EDGE_CASE_ROWS),
    )


def test_keeps_exactly_one_row_per_group(spark):
    duplicates = [
        (None, generate_prose(7)),
        (None, generate_prose(9)),
        (99, generate_prose(8).upper()),
        (50, generate_prose(10, 40_000) + " one more"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (4, 2**40)}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        [
            (*row, "en", "web", len(row[1] or ""), *CONFLICTING_COLUMN_NAMES)
            for row in expected
        ],
    )


def test_deduplicates_skewed_group_with_minimal_schema(spark, large_scale_plans):
    rows = [
        (doc_id, generate_prose(0 if doc_id % 2 else doc_id, 20))
        for doc_id in range(1, 60)
    ] + [(1, generate_prose(0, 20))] * 9
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert_same_rows(
        deduplicated_df, [row for row in set(rows) if row[0] == 1 or row[0] % 2 == 0]
    )


def test_accepts_empty_input_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_groups(documents(spark, []), max_distance=5)


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(queries.read_corpus_table(spark, sample_dir))
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir), reference_simhash_dedup(rows)
    )
