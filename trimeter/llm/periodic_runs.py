"""Detect and collapse periodic runs: consecutively repeated word sequences, as in spam or degenerate model output.

Text is split into words on ASCII whitespace, and words are indexed from 0. A run is a maximal span whose words repeat
with some smallest ``period`` and that is at least ``min_repeats`` periods and ``min_words`` words long. Runs may overlap
or be nested. All runs are detected, regardless of period.

Short periods are scanned directly. Longer ones are detected one scale at a time: for periods from s to 2s - 1, every
n-gram of 2s words is hashed, and a position is a minimizer if it has the minimum hash in some window of 2s positions.
Inside a run each window contains a full period, so its minimizers have equal hashes and are exactly one period apart.
Each such adjacent pair is a seed, which is extended by comparing the actual words. A hash collision therefore never
causes a false positive, and can cause a false negative only by colliding with the minimum 64-bit hash in the period.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, arrow_udf, get, isnotnull, when

from trimeter.arguments import require_positive
from trimeter.llm.batches import (
    from_binary,
    map_slices,
    slice_batch,
    to_binary,
    to_lists,
)
from trimeter.llm.corpus import select_texts, sanitize_text
from trimeter.llm.words import CodedWords
from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.shipping import ship_package

# Lower bound for min_repeats: a run must fit two periods of hashes, each of which spans up to two periods.
MIN_REPEATS = 4
MIN_WORDS = 6

# Periods below this value are scanned directly. Must be a power of two.
FIRST_SCALE = 8

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RUN_FIELDS = ["start", "length", "period"]
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

Run = tuple[int, int, int]


def detect_periodic_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for every row, including duplicates.

    Each run has a ``start``, ``length`` and ``period`` in words, and runs are sorted by start, then period. Collapsing
    removes every word after the first period of a run, along with its preceding whitespace. A null or empty text has
    no runs and collapses to an empty string. No shuffle is required, and other columns are ignored.
    """
    _require_valid_limits(min_repeats, min_words)
    return map_slices(
        select_texts(docs),
        lambda batch: [
            batch["doc_id"],
            *_analyse_texts(batch["text"], min_repeats, min_words),
        ],
        _SCHEMA,
    )


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse ``text`` as in ``detect_periodic_runs``, preserving all rows and columns. Null texts stay null."""
    collapsed = _collapse_text(sanitize_text(), min_repeats, min_words)
    return repartition_small_input(docs, "doc_id").withColumn(
        "text", when(isnotnull("text"), collapsed)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest repeat count, including partial repeats, or null if ``runs`` is empty."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def find_runs(
    codes: np.ndarray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return (start, length, period) for all runs in the concatenated word ``codes``, sorted by start, then period."""
    # Terminate each text with a unique sentinel so that no run can cross a text boundary.
    n_texts = len(offsets) - 1
    sizes = np.diff(offsets)
    sequence = np.insert(codes, offsets[1:], -1 - np.arange(n_texts))
    short_period_runs = (
        run for period in range(1, FIRST_SCALE) for run in _scan_lag(sequence, period)
    )
    period_by_span: dict[tuple[int, int], int] = {}
    for start, length, period in (
        *short_period_runs,
        *_extend_seeds(sequence, np.repeat(sizes, sizes + 1)),
    ):
        # Multiples of a run's period match the same span later, so keep the first (smallest) period.
        period_by_span.setdefault((start, length), period)
    runs = np.array(
        [(*span, period) for span, period in period_by_span.items()], np.int64
    ).reshape(-1, 3)
    runs = runs[runs[:, 1] >= np.maximum(min_repeats * runs[:, 2], min_words)]
    runs[:, 0] -= np.searchsorted(offsets[1:] + np.arange(n_texts), runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _require_valid_limits(min_repeats: int, min_words: int) -> None:
    require_positive(min_repeats=min_repeats, min_words=min_words)
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"min_repeats must be at least {MIN_REPEATS}, got {min_repeats!r}"
        )


def _collapse_text(text: Column, min_repeats: int, min_words: int) -> Column:
    _require_valid_limits(min_repeats, min_words)
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def collapse_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batch(pa.record_batch({"text": texts}))
        return pa.concat_arrays(
            [
                _analyse_texts(batch["text"], min_repeats, min_words)[-1]
                for batch in batches
            ]
        )

    return collapse_udf(text)


def _analyse_texts(
    texts: pa.Array, min_repeats: int, min_words: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the word count, runs and collapsed form of each text."""
    data, text_offsets = from_binary(texts, np.uint8)
    words = CodedWords.of(data, text_offsets)
    starts, lengths, periods = find_runs(
        words.codes, words.offsets, min_repeats, min_words
    ).T
    run_offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = to_lists(
        pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS),
        run_offsets,
    )

    is_removed = np.zeros(len(data), bool)
    for start, end in zip(
        words.ends[starts + periods - 1].tolist(),
        words.ends[starts + lengths - 1].tolist(),
    ):
        is_removed[start:end] = True
    collapsed_offsets = text_offsets - np.searchsorted(
        np.flatnonzero(is_removed), text_offsets
    )
    return (
        np.diff(words.offsets),
        runs,
        to_binary(data[~is_removed], collapsed_offsets).view(pa.string()),
    )


def _scan_lag(sequence: np.ndarray, period: int) -> Iterator[Run]:
    """Find spans that repeat at least ``MIN_REPEATS`` times at ``period``, which may not be their smallest period."""
    edges = np.flatnonzero(
        np.diff(sequence[:-period] == sequence[period:], prepend=False, append=False)
    )
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2] + period
    is_long = lengths >= MIN_REPEATS * period
    return (
        (start, length, period)
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist())
    )


def _extend_seeds(sequence: np.ndarray, text_sizes: np.ndarray) -> Iterator[Run]:
    """Extend each seed to its maximal periodic span, in ascending order of scale."""
    for pos, period in _find_seeds(sequence, text_sizes):
        n_before = _common_prefix_length(
            sequence[:pos][::-1], sequence[: pos + period][::-1]
        )
        n_after = _common_prefix_length(sequence[pos + period :], sequence[pos:])
        yield pos - n_before, n_before + period + n_after, period


def _find_seeds(
    sequence: np.ndarray, text_sizes: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (position, period) for adjacent equal minimizers, keeping only the first of an evenly spaced series."""
    positions = np.arange(len(sequence))
    hashes = _mix_hash(sequence.astype(np.int64).view(np.uint64) + _HASH_MULTIPLIER)
    scale = 1
    while len(hashes) >= MIN_REPEATS * scale:
        # Combine hashes of `scale` words into hashes of twice as many. Those that would run past the end are unchanged.
        hashes[:-scale] = _mix_hash(hashes[:-scale] * _HASH_MULTIPLIER + hashes[scale:])
        if scale >= FIRST_SCALE:
            minimizers = _find_minimizers(hashes, 2 * scale)
            gaps = np.diff(minimizers) * (
                hashes[minimizers[:-1]] == hashes[minimizers[1:]]
            )
            is_seed = (
                (gaps >= scale) & (gaps < 2 * scale) & (np.diff(gaps, prepend=0) != 0)
            )
            yield from zip(
                positions[minimizers[:-1][is_seed]].tolist(), gaps[is_seed].tolist()
            )
            fits_next_scale = text_sizes >= MIN_REPEATS * 2 * scale
            positions = positions[fits_next_scale]
            hashes = hashes[fits_next_scale]
            text_sizes = text_sizes[fits_next_scale]
        scale *= 2


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return positions whose hash is the minimum of some window, including ties. ``window`` must be a power of two."""
    minima = np.pad(_sliding_window_reduce(np.minimum, hashes, window), window - 1)
    return np.flatnonzero(_sliding_window_reduce(np.maximum, minima, window) == hashes)


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, window: int
) -> np.ndarray:
    for power in range(window.bit_length() - 1):
        values = reducer(values[: -(1 << power)], values[1 << power :])
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the common prefix length. Chunks double in size, so the cost is proportional to the result."""
    n_matched, chunk_size = 0, 64
    while n_matched < len(shorter):
        end = min(n_matched + chunk_size, len(shorter))
        if len(
            mismatches := np.flatnonzero(
                shorter[n_matched:end] != longer[n_matched:end]
            )
        ):
            return n_matched + int(mismatches[0])
        n_matched, chunk_size = end, 2 * chunk_size
    return n_matched
