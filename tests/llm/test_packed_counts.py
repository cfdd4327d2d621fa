"""Test that packed partial counts sum exactly, regardless of hash collisions and batch boundaries."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trimeter.llm.packed_counts import add_up_buckets, pack_counts

PARTIAL_COUNTS = st.lists(
    st.tuples(st.text("aé\0😀", max_size=2), st.integers(-3, 9) | st.just(2**53 + 1)),
    min_size=1,
)


def make_packed_batch(
    partial_counts: list[tuple[str, int]], n_buckets: int
) -> pa.RecordBatch:
    keys, counts = zip(*partial_counts)
    hashes = np.array([zlib.crc32(key.encode()) - 2**31 for key in keys])
    columns = pack_counts(pa.array(keys), np.array(counts), hashes, n_buckets)
    return pa.record_batch(columns, ["bucket", "keys", "lengths", "counts"])


def merge_packed_counts(
    batches, min_count: int, held_bytes: int
) -> list[tuple[str, int]]:
    totals = add_up_buckets(batches, min_count, held_bytes)
    return sorted(
        row
        for keys, counts in totals
        for row in zip(keys.to_pylist(), counts.to_pylist())
    )


@settings(deadline=None)
@given(
    st.lists(PARTIAL_COUNTS, min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 7),
    st.integers(0, 200),
)
def test_totals_match_reference_counter(batches, n_buckets, rows_per_batch, held_bytes):
    totals = Counter()
    for key, count in (partial for batch in batches for partial in batch):
        totals[key] += count
    table = pa.Table.from_batches(
        [make_packed_batch(batch, n_buckets) for batch in batches]
    ).sort_by("bucket")
    actual = merge_packed_counts(table.to_batches(rows_per_batch), 4, held_bytes)
    assert actual == sorted((key, count) for key, count in totals.items() if count >= 4)


def test_memory_is_bounded_when_key_repeats_in_every_batch():
    key = "w" * 100_000
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for _ in range(300):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield make_packed_batch([(key, 2)], 5)

    assert merge_packed_counts(generate_batches(), 1, held_bytes=500_000) == [
        (key, 600)
    ]
    assert max(memory_samples) < 3_000_000


def test_empty_partition_yields_no_totals():
    assert merge_packed_counts([], 1, 0) == []
