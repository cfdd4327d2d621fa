"""Exact counts of all frequent phrases, by sampling (Toivonen, "Sampling Large Databases for Association Rules", 1996).

A-Z are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and segments into words at spaces and
tabs. A phrase is a word n-gram within one segment. Every occurrence is counted, including overlapping ones.

A sample of the documents is mined at a lowered threshold to produce candidate phrases. A full pass then counts the
candidates and their negative border: non-candidates whose subphrases are all candidates. Any other phrase contains a
border phrase, and can be frequent only if that border phrase is. Frequent border phrases (failures) are added to the
candidates, and further passes count only the new border until no failures remain. The sample therefore affects the
amount of work, but never the result.

The candidate set grows with the corpus, so it is broadcast as a Bloom filter of bounded size. A false positive only
adds an extra candidate. Counts are keyed by the phrase text, never by its hash.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    make_valid_utf8,
    shiftleft,
    shiftrightunsigned,
    split,
    xxhash64,
)

from trimeter.arguments import require_positive
from trimeter.llm.batches import Batches, from_binary
from trimeter.llm.corpus import select_texts
from trimeter.llm.packed_counts import find_frequent_keys
from trimeter.llm.words import CodedWords, byte_membership_mask
from trimeter.plans.scratch import Materializer, materialize, working_tables
from trimeter.plans.sieve import HASH_BIT_OFFSETS, build_bloom_filter, max_filter_slots

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"

SAMPLE_FRACTION = 0.1

# A phrase becomes a candidate at this fraction of the expected sample count of a phrase with exactly ``min_count``.
THRESHOLD_LOWERING_FACTOR = 0.7

PHRASES_PER_SLOT = 3

# Counting needs about 25 times the text size as working memory, so it uses smaller slices than other kernels.
SLICE_BYTES = 2 << 20

_PIECE_ENDS, _SPACES = b".,;:!?\n\v\f\r", b" \t"


def frequent_phrases(
    docs_df: DataFrame,
    min_count: int,
    max_words: int,
    sample_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Count all phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. Words are joined by single spaces, and the empty phrase holds the
    language's total word count. A null language becomes ``und``. Null and empty texts contribute nothing, duplicate
    rows are each counted, and other columns are ignored. Very long texts are counted in full but in chunks, so they
    need no more working memory than many short ones.
    """
    require_positive(min_count=min_count, max_words=max_words)
    if not 0 < sample_share <= 1:
        raise ValueError(
            f"sample_share must be above 0 and at most 1, got {sample_share!r}"
        )
    language = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    texts_df = select_texts(docs_df, language.alias("lang")).drop("doc_id")
    sample_min_count = max(int(THRESHOLD_LOWERING_FACTOR * sample_share * min_count), 1)
    with working_tables(docs_df.sparkSession) as materializer:
        # Maximum-length phrases are never subphrases, so they are counted the same as candidates or on the border.
        candidates_df = _count(
            texts_df.sample(float(sample_share), seed=0),
            [],
            max_words - 1,
            sample_min_count,
            materializer,
        )
        n_slots = min(
            candidates_df.count() // PHRASES_PER_SLOT + 1,
            max_filter_slots(docs_df.sparkSession),
        )
        bloom_filters, pass_dfs = [_build_phrase_filter(candidates_df, n_slots)], []
        while True:
            pass_dfs.append(
                _count(texts_df, bloom_filters, max_words, min_count, materializer)
            )
            failure_filter = _build_phrase_filter(
                pass_dfs[-1].filter("is_border"), n_slots
            )
            logger.info(
                "pass %d over the corpus %s",
                len(pass_dfs),
                "has failures" if failure_filter.any() else "closes it",
            )
            if not failure_filter.any():
                return materialize(
                    reduce(DataFrame.union, pass_dfs).drop("is_border"),
                    "frequent-phrases",
                )
            bloom_filters = [bloom_filters[0] | failure_filter, bloom_filters[0]]


def count_candidate_phrases(
    part: pa.RecordBatch, bloom_filters: Sequence[np.ndarray], max_words: int
) -> Iterator[list]:
    """Yield the ``key``, ``count`` and ``hash`` columns for a batch of texts, one phrase length at a time.

    A key such as ``new york .1en`` packs the words, a period (which no word contains), the negative border flag and
    the language. Aggregating on one short column is much faster than on three.

    A phrase is counted if the first of the ``bloom_filters`` contains all its subphrases and the second, from the
    previous pass, does not. With no filters, every phrase is counted.
    """
    tokens = _TokenizedSlice(part)
    if len(bloom_filters) < 2:
        yield tokens.word_totals()
    hashes = tokens.language_hashes
    subphrase_masks = [np.ones(len(tokens.word_hashes), bool)] * max(
        len(bloom_filters), 1
    )
    for n_words in range(1, min(max_words, len(tokens.word_hashes)) + 1):
        hashes = (
            _rotate_left(hashes[: len(subphrase_masks[0])])
            ^ tokens.word_hashes[n_words - 1 :]
        )
        should_count = (
            subphrase_masks[0] & ~subphrase_masks[1]
            if len(bloom_filters) > 1
            else subphrase_masks[0]
        )
        candidate_masks = (
            _probe_phrase_filters(hashes, subphrase_masks, bloom_filters)
            if bloom_filters and n_words < max_words
            else subphrase_masks
        )
        yield tokens.tally(np.flatnonzero(should_count), n_words, ~candidate_masks[0])
        subphrase_masks = [
            mask[:-1] & mask[1:] & tokens.goes_on[1 : len(mask)]
            for mask in candidate_masks
        ]


def split_into_signed_batches(
    part: pa.RecordBatch, max_words: int, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Split a slice into size-bounded (batch, sign) pairs whose signed counts sum to the counts of the slice.

    Only the last text in a slice can be oversized, in which case it is chunked at word boundaries. Each chunk overlaps
    the next far enough to complete the phrases that start in it. The overlap is also yielded with sign -1 to cancel
    the double counting.
    """
    last_row = part.slice(part.num_rows - 1)
    text = memoryview(from_binary(last_row["text"], np.uint8)[0])
    if len(text) <= max_bytes:
        yield part, 1
        return

    def build_chunk(start: int, end: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "text": pa.array([bytes(text[start:end])], pa.string()),
                "lang": last_row["lang"],
            }
        )

    if part.num_rows > 1:
        yield part.slice(0, part.num_rows - 1), 1
    delimiters = re.escape(_PIECE_ENDS + _SPACES)
    overlap_pattern, start = (
        re.compile(
            b"[%b](?:[%b]*[^%b]+){0,%d}"
            % (delimiters, delimiters, delimiters, max(max_words - 1, 0))
        ),
        0,
    )
    while overlap := overlap_pattern.search(text, start + max_bytes):
        yield build_chunk(start, overlap.end()), 1
        yield build_chunk(*overlap.span()), -1
        start = overlap.start()
    yield build_chunk(start, len(text)), 1


class _TokenizedSlice:
    """A slice's words as flat arrays, with their languages. ``goes_on`` marks words that continue a segment."""

    def __init__(self, part: pa.RecordBatch):
        data, text_offsets = from_binary(pc.ascii_lower(part["text"]), np.uint8)
        self._words = CodedWords.of(data, text_offsets, _PIECE_ENDS + _SPACES)
        self._hashes_by_code = _xxhash64_values(self._words.distinct)
        self.word_hashes = self._hashes_by_code[self._words.codes]
        self.goes_on = np.ones(len(self.word_hashes) + 1, bool)
        self.goes_on[self._words.offsets] = False
        self.goes_on[
            np.searchsorted(
                self._words.starts,
                np.flatnonzero(byte_membership_mask(data, _PIECE_ENDS)),
            )
        ] = False

        languages = part["lang"].dictionary_encode()
        language_names = languages.dictionary.cast(pa.binary())
        self._tags = pa.array(
            [
                b".%d%b" % (is_border, name)
                for name in language_names.to_pylist()
                for is_border in (0, 1)
            ]
        )
        self._language_codes = np.repeat(
            languages.indices.to_numpy(), np.diff(self._words.offsets)
        )
        self.language_hashes = _xxhash64_values(language_names)[self._language_codes]

    def word_totals(self) -> list:
        keys = self._tags[::2]
        return [
            keys.view(pa.string()),
            np.bincount(self._language_codes, minlength=len(keys)),
            _xxhash64_values(keys),
        ]

    def tally(self, starts: np.ndarray, n_words: int, is_border: np.ndarray) -> list:
        """Return the keys, counts and hashes of the distinct phrases of ``n_words`` words that begin at ``starts``."""
        word_codes = {
            f"word{position}": self._words.codes[starts + position]
            for position in range(n_words)
        }
        occurrences = pa.table(
            {"tag": 2 * self._language_codes[starts] + is_border[starts], **word_codes}
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        columns = {name: counts[name].combine_chunks() for name in counts.column_names}
        decoded_words = (
            self._words.distinct.take(columns[name]) for name in word_codes
        )
        keys = pc.binary_join_element_wise(
            *decoded_words, self._tags.take(columns["tag"]), b" "
        )
        hashes = _xxhash64_values(self._tags)[columns["tag"].to_numpy()]
        for name in word_codes:
            hashes = (
                _rotate_left(hashes) ^ self._hashes_by_code[columns[name].to_numpy()]
            )
        return [keys.view(pa.string()), columns["count_all"].to_numpy(), hashes]


def _count(
    texts_df: DataFrame,
    bloom_filters: list[np.ndarray],
    max_words: int,
    min_count: int,
    materializer: Materializer,
) -> DataFrame:
    """Run one counting pass and return the frequent phrases. Each slice is pre-aggregated to avoid hot keys."""
    broadcast_filters = texts_df.sparkSession.sparkContext.broadcast(bloom_filters)

    def count_slices(slices: Batches) -> Iterator[list]:
        for part in slices:
            for chunk, sign in split_into_signed_batches(part, max_words, SLICE_BYTES):
                for keys, counts, hashes in count_candidate_phrases(
                    chunk, broadcast_filters.value, max_words
                ):
                    yield [keys, sign * counts, hashes]

    frequent_df = find_frequent_keys(texts_df, count_slices, min_count, SLICE_BYTES)
    split_keys_df = frequent_df.withColumn("key", split("key", "[.]", 2))
    fields = (
        "substr(key[1], 2) AS lang",
        "rtrim(key[0]) AS phrase",
        "startswith(key[1], '1') AS is_border",
    )
    try:
        return materializer(split_keys_df.selectExpr(*fields, "count"))
    finally:
        broadcast_filters.unpersist()


def _build_phrase_filter(phrases_df: DataFrame, n_slots: int) -> np.ndarray:
    populated_slots = build_bloom_filter(
        phrases_df.select(_phrase_hash().alias("hash")), n_slots
    ).toArrow()
    slots = np.zeros(n_slots, np.int64)
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return slots


def _probe_phrase_filters(
    hashes: np.ndarray,
    subphrase_masks: list[np.ndarray],
    bloom_filters: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """For each Bloom filter, return a mask of the phrases that it contains along with all their subphrases."""
    bits = reduce(
        np.bitwise_or, (1 << (hashes >> offset & 63) for offset in HASH_BIT_OFFSETS)
    )
    slots = hashes % len(bloom_filters[0])
    return [
        mask & (bloom_filter[slots] & bits == bits)
        for mask, bloom_filter in zip(subphrase_masks, bloom_filters)
    ]


def _phrase_hash() -> Column:
    """Match the rolling hash in ``count_candidate_phrases``: seed with the language, then rotate and XOR per word."""

    def update_hash(acc: Column, word: Column) -> Column:
        return (
            shiftleft(acc, 1)
            .bitwiseOR(shiftrightunsigned(acc, 63))
            .bitwiseXOR(xxhash64(word))
        )

    return aggregate(split("phrase", " "), xxhash64("lang"), update_hash)


def _rotate_left(hashes: np.ndarray) -> np.ndarray:
    return hashes << 1 | hashes >> 63 & 1


def _xxhash64_values(values: pa.Array) -> np.ndarray:
    """Hash each value, producing the same result as Spark's ``xxhash64``."""
    digests = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(42)
    )
    return np.fromiter(digests, np.uint64, len(values)).view(np.int64)
