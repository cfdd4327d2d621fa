"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each k-gram of code points is hashed with a rolling hash, and the minimum of every ``window`` consecutive hashes is
selected (the rightmost on ties). A fingerprint consists of the selected hashes and their positions. Two texts with a
common substring of ``k + window - 1`` code points are guaranteed to share a hash from that substring, while common
substrings shorter than ``k`` are not detected.

A text with fewer than ``window`` hashes is treated as a single window, and a text shorter than ``k`` is hashed whole.
Null and empty texts have an empty fingerprint.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from trimeter.arguments import require_positive
from trimeter.llm.batches import sizes_to_offsets, to_lists
from trimeter.llm.corpus import select_texts, sanitize_text
from trimeter.plans.shipping import ship_package

K = 16
WINDOW = 32

# Long texts are processed in overlapping blocks of this many windows, sized to fit in the CPU cache.
BLOCK = 1 << 15

# The rolling hash base (odd, so it is invertible modulo 2^64) and the multiplier used for bit mixing.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# One past the maximum Unicode code point; used to pad texts shorter than k.
_PADDING_CODE_POINT = 0x110000


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates.

    Requires no shuffle. Other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", fingerprint("text", k, window).alias("fingerprint")
    )


def fingerprint(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return a struct of the selected ``hashes`` and their ``positions`` (ascending, 0-based code point offsets)."""
    require_positive(k=k, window=window)
    ship_package(SparkSession.active())

    @arrow_udf("hashes array<long>, positions array<int>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*(winnow(text.as_py(), k, window) for text in texts))
        offsets = sizes_to_offsets(list(map(len, hashes)))
        columns = [
            to_lists(np.concatenate(values), offsets) for values in (hashes, positions)
        ]
        return pa.StructArray.from_arrays(columns, ["hashes", "positions"])

    return fingerprint_udf(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, from 0 to 1, or 1 if both are empty."""
    n_common, n_union = (
        size(set_op(left["hashes"], right["hashes"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(n_common, n_union), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return each ``position`` of a shared hash in ``left``, with its first ``other_position`` in ``right``."""

    @arrow_udf("array<struct<position: int, other_position: int>>")
    def match_positions_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = []
        for pair in zip(left_batch, right_batch):
            left_fp, right_fp = (scalar.as_py() for scalar in pair)
            first_pos = (
                dict(zip(reversed(right_fp["hashes"]), reversed(right_fp["positions"])))
                if right_fp
                else {}
            )
            left_entries = (
                zip(left_fp["hashes"], left_fp["positions"]) if left_fp else ()
            )
            matches.append(
                [
                    (position, first_pos[value])
                    for value, position in left_entries
                    if value in first_pos
                ]
            )
        return pa.array(
            matches,
            pa.list_(pa.struct({"position": pa.int32(), "other_position": pa.int32()})),
        )

    return match_positions_udf(left, right)


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a single text and their positions."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if len(points) < k:
        points = np.pad(
            points, (0, k - len(points)), constant_values=_PADDING_CODE_POINT
        )
    window = min(window, len(points) - k + 1)
    overlap = window + k - 2
    selected_hashes = []
    positions = []
    last_position = -1
    for start in range(0, len(points) - overlap, BLOCK):
        hashes = rolling_hashes(points[start : start + BLOCK + overlap], k)
        min_indices = _sliding_window_argmin(hashes, window)
        is_new = np.concatenate(
            [
                [start + min_indices[0] != last_position],
                min_indices[1:] != min_indices[:-1],
            ]
        )
        last_position = start + min_indices[-1]
        min_indices = min_indices[is_new]
        selected_hashes.append(hashes[min_indices])
        positions.append(start + min_indices)
    return np.concatenate(selected_hashes), np.concatenate(positions)


def rolling_hashes(points: np.ndarray, k: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every k-gram of code points as a rescaled difference of prefix sums."""
    powers, inverse_powers = _base_powers(1 << len(points).bit_length())
    prefix_sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * powers[: len(points)], out=prefix_sums[1:])
    hashes = prefix_sums[k:] - prefix_sums[:-k]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MIX_MULTIPLIER
    return hashes.view(np.int64)


@lru_cache
def _base_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _sliding_window_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's minimum, computed by repeatedly merging two shorter windows that cover it."""
    indices = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < window:
        step = min(span, window - span)
        left, right = values[:-step], values[step:]
        indices = np.maximum(indices[:-step], indices[step:] * (right <= left))
        values = np.minimum(left, right)
        span = span + step
    return indices
