"""Aggregate partial counts when nearly all keys are rare, such as the phrases in a corpus.

Map-side aggregation saves almost nothing for such keys, and processing each one as a row costs far more than extracting
it. Keys are therefore hashed into buckets, and each batch's keys for one bucket are packed into a single row for the
shuffle. Spark sorts these rows, and each task aggregates one bucket at a time. The number of buckets grows with the
input while their size does not, which bounds task memory. The trade-off is fewer keys per row as the input grows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trimeter.llm.batches import (
    Batches,
    from_binary,
    map_partitions,
    sizes_to_offsets,
    to_binary,
)
from trimeter.plans.partitions import estimate_size_bytes, fixed_partitions_for

INPUT_BYTES_PER_BUCKET = 1 << 20

# An incomplete bucket is pre-aggregated each time it grows by this much, so a hot key cannot exhaust memory.
MAX_BUFFER_BYTES = 24 << 20

_PACKED_SCHEMA = "bucket long, keys binary, lengths binary, counts binary"


def find_frequent_keys(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Sequence]],
    min_count: int,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Return each ``key`` whose exact total ``count`` is at least ``min_count``.

    ``kernel`` receives the slices of one partition of ``df`` and yields three non-null columns: string keys, their
    partial counts (which may be negative), and a 64-bit hash of each key. The hash is only used for bucketing.
    """
    # Small inputs get just enough buckets to use all cores, since more would only reduce the keys per packed row.
    n_buckets = max(
        min(estimate_size_bytes(df), 1 << 62) // INPUT_BYTES_PER_BUCKET,
        fixed_partitions_for(df),
    )

    def count_and_pack(parts: Batches) -> Iterator[list]:
        return (
            pack_counts(*columns, n_buckets)
            for columns in kernel(parts)
            if len(columns[0])
        )

    packed = map_partitions(df, count_and_pack, _PACKED_SCHEMA, slice_bytes)
    sorted_df = packed.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(
        sorted_df,
        partial(add_up_buckets, min_count=min_count),
        "key string, count long",
    )


def pack_counts(
    keys: pa.Array, counts: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> list:
    """Return one row per non-empty bucket, in ascending order, with its concatenated keys, key lengths and counts."""
    buckets = hashes % n_buckets
    order = np.argsort(buckets)
    sorted_buckets = buckets[order]
    bounds = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-1))
    key_bytes, offsets = from_binary(keys.take(order), np.uint8)
    numeric_columns = np.diff(offsets).astype(np.int32), counts[order].astype(
        np.int64, copy=False
    )
    return [
        sorted_buckets[bounds[:-1]],
        to_binary(key_bytes, offsets[bounds]),
        *(to_binary(col, bounds) for col in numeric_columns),
    ]


def add_up_buckets(
    parts: Batches, min_count: int, held_bytes: int = MAX_BUFFER_BYTES
) -> Iterator[list]:
    """Yield the frequent keys and their total counts from packed rows sorted by bucket."""
    buffer, current_bucket, bytes_added = [], None, 0
    for batch in parts:
        buckets = batch["bucket"].to_numpy()
        if buckets[-1] != current_bucket:
            current_bucket = buckets[-1]
            n_finished = int(np.searchsorted(buckets, buckets[-1]))
            yield _sum_and_filter_counts(
                [*buffer, _unpack_counts(batch.slice(0, n_finished))], min_count
            )
            buffer = []
            bytes_added = 0
            batch = batch.slice(n_finished)
        buffer.append(_unpack_counts(batch))
        bytes_added += buffer[-1].nbytes
        if bytes_added > held_bytes:
            buffer = [_sum_partial_counts(buffer)]
            bytes_added = 0
    if buffer:
        yield _sum_and_filter_counts(buffer, min_count)


def _unpack_counts(packed: pa.RecordBatch) -> pa.Table:
    key_bytes, _ = from_binary(packed["keys"], np.uint8)
    lengths, _ = from_binary(packed["lengths"], np.int32)
    counts, _ = from_binary(packed["counts"], np.int64)
    return pa.table(
        {
            "key": to_binary(key_bytes, sizes_to_offsets(lengths)).view(pa.string()),
            "count": counts,
        }
    )


def _sum_partial_counts(partials: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partials)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).select(["key", "count"])


def _sum_and_filter_counts(partials: list[pa.Table], min_count: int) -> list:
    totals = _sum_partial_counts(partials)
    return [
        column.combine_chunks()
        for column in totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).columns
    ]
