"""Find edges that connect all 64-bit fingerprints within a small Hamming distance, without enumerating every pair.

Fingerprints are bucketed by their Golay keys. Candidate pairs are verified within each bucket, and the matches are
reduced to a spanning forest.

A large cluster of near duplicates produces dozens of oversized buckets with mostly the same members, and in a very
large corpus every bucket is oversized. The members of oversized buckets are therefore pooled and searched once, using
keys that are 50% wider. If a bucket is still oversized, the bits that vary within it are split into
``max_distance + 1`` blocks, and any two neighbours must agree on at least one block. None of these steps loses an edge.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from trimeter.llm.batches import Batches, map_partitions, map_slices, rebatch_by_key
from trimeter.llm.golay import MAX_DISTANCE, fuzzy_keys
from trimeter.plans.components import union_components, build_star_forest
from trimeter.plans.partitions import fixed_partitions_for
from trimeter.plans.scratch import Materializer
from trimeter.plans.skew import skew_aware_join
from trimeter.settings import ROWS_PER_SALT_BUCKET

# Above this size, comparing the members of a Golay bucket costs more than adding them to the pooled search.
MAX_BUCKET_SIZE = 512

# A bucket is oversized if it has more than this many sampled members. This only affects where the work is done.
SAMPLES_PER_BUCKET = 32

# A task reduces its edges to a spanning forest after buffering this many, and emits the forest once it is this large.
EDGES_PER_MERGE = 1 << 20

Edges = tuple[np.ndarray, np.ndarray]


def require_valid_distance(max_distance: int) -> None:
    if max_distance not in range(MAX_DISTANCE + 1):
        raise ValueError(
            f"max_distance must be an integer from 0 to {MAX_DISTANCE}, got {max_distance!r}"
        )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, store: Materializer
) -> DataFrame:
    """Return edges between the distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """

    def assign_buckets(df: DataFrame) -> DataFrame:
        def compute_keys(batch: pa.RecordBatch) -> tuple:
            return fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance)

        return map_slices(
            df.select("fingerprint"),
            compute_keys,
            "key long, fingerprint long, is_home boolean",
        )

    max_size = min(MAX_BUCKET_SIZE, ROWS_PER_SALT_BUCKET.of(fingerprints.sparkSession))
    members = assign_buckets(fingerprints)
    oversized = store(
        _find_oversized_buckets(
            assign_buckets(fingerprints.filter(_is_sampled(max_size))), max_size
        ).drop("varying")
    )
    if oversized.isEmpty():
        return _find_verified_edges(members.repartition("key"), max_distance)
    joined = skew_aware_join(members, oversized, ["key"], "left", oversized)
    pool = store(joined.filter("count IS NOT NULL").select("fingerprint").distinct())
    small_buckets = joined.filter("count IS NULL").drop("count").repartition("key")
    return _find_verified_edges(small_buckets, max_distance).union(
        _find_pooled_edges(pool, max_distance, store)
    )


def covering_masks(max_distance: int) -> list[int]:
    """Return bit masks such that, for any ``max_distance`` bits, at least one mask excludes them all.

    See Pagh, "CoveringLSH", 2016. Each bit is assigned a binary vector of length ``max_distance + 1``, and each mask
    excludes the bits orthogonal to one such vector, which is about half of them. ``max_distance`` vectors cannot span
    the space, so some vector is orthogonal to all of them.
    """
    n_vectors = (2 << max_distance) - 1
    vectors = np.arange(1, n_vectors + 1)[:, None]
    mask_bits = np.bitwise_count(vectors & np.arange(64) % n_vectors + 1) % 2
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def _find_pooled_edges(
    pool: DataFrame, max_distance: int, store: Materializer
) -> DataFrame:
    max_size = ROWS_PER_SALT_BUCKET.of(pool.sparkSession)
    n_blocks = max_distance + 1
    bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) != 0)"
    block_sql = f"aggregate(filter({bits_sql}, (bit, turn) -> turn % {n_blocks} = number), 0L, (mask, bit) -> mask | bit)"
    block_masks = expr(
        f"transform(sequence(0, {n_blocks - 1}), number -> {block_sql})"
    ).alias("masks")

    initial_masks = array(
        *(lit(mask).cast("long") for mask in covering_masks(max_distance))
    )
    members = _split_buckets_by_mask(
        pool.select("*", lit(0).alias("key"), initial_masks.alias("masks"))
    )
    small_buckets = []
    while not (
        oversized := store(
            _find_oversized_buckets(members.filter(_is_sampled(max_size)), max_size)
        )
    ).isEmpty():
        joined = store(
            skew_aware_join(
                members,
                oversized.select("key", block_masks),
                ["key"],
                "left",
                oversized,
            )
        )
        small_buckets.append(joined.filter("masks IS NULL").drop("masks"))
        members = _split_buckets_by_mask(joined)
    # Cost depends on the number of comparisons rather than data size, so Spark must not coalesce these partitions.
    n_partitions = max(
        fixed_partitions_for(pool), pool.sparkSession.sparkContext.defaultParallelism
    )
    buckets = reduce(DataFrame.unionByName, small_buckets, members).repartition(
        n_partitions, "key"
    )
    return _find_verified_edges(buckets.withColumn("is_home", lit(True)), max_distance)


def _split_buckets_by_mask(members: DataFrame) -> DataFrame:
    """Split each bucket by the masked fingerprint bits, once for each of its ``masks``."""
    exploded = members.withColumn("mask", explode("masks"))
    return exploded.selectExpr(
        "xxhash64(key, mask, fingerprint & mask) AS key", "fingerprint"
    )


def _sampling_interval(max_size: int) -> int:
    return max(max_size // SAMPLES_PER_BUCKET, 1)


def _is_sampled(max_size: int) -> Column:
    return pmod(xxhash64("fingerprint"), _sampling_interval(max_size)) == 0


def _find_oversized_buckets(sample: DataFrame, max_size: int) -> DataFrame:
    """Return the ``key``, estimated ``count`` and ``varying`` bits of buckets larger than roughly ``max_size``."""
    varying = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    buckets = (
        sample.groupBy("key")
        .agg(count("*").alias("count"), varying)
        .filter(col("count") > SAMPLES_PER_BUCKET)
    )
    return buckets.withColumn("count", col("count") * _sampling_interval(max_size))


def _find_verified_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Verify candidate pairs within each bucket. A pair can share several buckets, so each task merges its edges."""

    def find_edges(batches: Batches) -> Iterator[Edges]:
        edges = [(np.empty(0, np.int64),) * 2]
        n_buffered = 0
        for batch in rebatch_by_key(batches, "key"):
            edges.append(_find_edges_in_buckets(batch, max_distance))
            if (n_buffered := n_buffered + len(edges[-1][0])) > EDGES_PER_MERGE:
                edges = [build_star_forest(*map(np.concatenate, zip(*edges)))]
                n_buffered = 0
                if len(edges[0][0]) > EDGES_PER_MERGE:
                    yield edges.pop()
        if edges:
            yield build_star_forest(*map(np.concatenate, zip(*edges)))

    return map_partitions(
        buckets.sortWithinPartitions("key", desc("is_home")),
        find_edges,
        "fingerprint long, other long",
    )


def _find_edges_in_buckets(members: pa.RecordBatch, max_distance: int) -> Edges:
    """Compare each ``is_home`` member with the members that follow it in its bucket, vectorized across buckets.

    A match is kept only if it joins two components, so a dense bucket yields no more edges than it has members.
    """
    keys = members["key"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    home_indices = np.flatnonzero(members["is_home"])
    n_following = (
        np.searchsorted(keys, keys[home_indices], side="right") - home_indices - 1
    )
    order = np.argsort(n_following, kind="stable")
    home_indices = home_indices[order]
    n_following = n_following[order]
    home_fingerprints = fingerprints[home_indices]
    roots = np.arange(len(keys))
    edges = []
    n_buffered = 0
    max_offset = n_following.max(initial=0)
    for offset, start in enumerate(
        np.searchsorted(n_following, np.arange(max_offset) + 1).tolist(), 1
    ):
        distances = np.bitwise_count(
            (
                home_fingerprints[start:] ^ fingerprints[offset:][home_indices[start:]]
            ).view(np.uint64)
        )
        matches = home_indices[start:][distances <= max_distance]
        matches = matches[roots[matches] != roots[offset:][matches]]
        edges.append((matches, matches + offset))
        if (n_buffered := n_buffered + len(matches)) > len(
            keys
        ) or offset == max_offset:
            roots = union_components(roots, *map(np.concatenate, zip(*edges)))
            edges = []
            n_buffered = 0
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]
