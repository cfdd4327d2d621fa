"""Helpers for size-bounded Arrow batches and for encoding numeric arrays as little-endian binary values."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trimeter.plans.shipping import ship_package

# Target bytes of text per slice. Kernels need several times their input size as working memory.
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")


@lru_cache(maxsize=1)
def per_worker(build: Callable[..., T], argument: Hashable) -> T:
    """Cache ``build(argument)`` across a worker's tasks. Only the latest result is cached, to bound memory usage."""
    return build(argument)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of slices. It must yield lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for arrays in kernel(
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch, slice_bytes)
        ):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``kernel`` to each slice independently."""
    return map_partitions(df, lambda slices: map(kernel, slices), schema)


def slice_batch(batch: pa.RecordBatch, slice_bytes: int | None = None) -> Batches:
    """Split a batch at row boundaries into slices with about ``slice_bytes`` of string and binary data each."""
    for start, end in chunk_ranges_by_size(
        sum(map(_row_byte_sizes, batch.columns)), slice_bytes or SLICE_BYTES
    ):
        yield batch.slice(start, end - start)


def _row_byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte size of each row's string or binary value, summed over the elements for list columns."""
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        list_offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            sizes_to_offsets(_row_byte_sizes(column.flatten()))[list_offsets]
        )
    return np.zeros(len(column), np.int64)


def chunk_ranges_by_size(sizes: np.ndarray, total: int) -> Iterable[tuple[int, int]]:
    """Return (start, end) ranges of consecutive chunks. Excluding its last item, each sums to less than ``total``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // total, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so no key spans batches. The caller must bound the rows per key."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(array: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary``, returning (values, offsets). Strings are read as UTF-8 bytes, and nulls as empty."""
    array = array.cast(pa.binary())
    array = array.fill_null(b"") if array.null_count else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
