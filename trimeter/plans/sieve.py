"""Bloom filters for selecting rows by key from a large table without shuffling it.

The keys are inserted into a Bloom filter small enough to broadcast: each key sets a few bits in one 64-bit slot, and a
row passes if all of its key's bits are set. False positives are possible, but always include all rows of the key, so
they are harmless to callers that recompute or verify the result. Only non-empty slots are broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from trimeter.plans.partitions import estimate_size_bytes
from trimeter.plans.skew import skew_aware_join
from trimeter.settings import MAX_BROADCAST_VALUES

MIN_SLOTS = 16

# Offsets of the six-bit fields in a key's hash that select which bits the key sets.
HASH_BIT_OFFSETS = (40, 46, 52, 58)

# The false positive rate is about 1 in 6 at this load, and 1 in 100 at a third of it.
MAX_KEYS_PER_SLOT = 16

# Target load when the number of keys is known, giving a false positive rate of 1 in 200.
KEYS_PER_SLOT = 4


def flag_candidates(
    df: DataFrame, key_hash: Column, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key may be in ``keys_df``. ``key_hash`` is the ``xxhash64`` of the row's key.

    If the keys exceed the filter's capacity, this falls back to a shuffle join on the key hashes.
    """
    if not exceeds_filter_capacity(keys_df):
        return flag_by_bloom_filter(df, key_hash, keys_df, flag_col)
    hashes = (
        keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    joined = skew_aware_join(
        df.withColumn("_hash", key_hash), hashes, ["_hash"], "left"
    )
    return joined.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def flag_by_bloom_filter(
    df: DataFrame,
    key_hash: Column,
    keys_df: DataFrame,
    flag_col: str,
    n_keys: int | None = None,
) -> DataFrame:
    """Like ``flag_candidates``, but never shuffle ``df``, whatever the false positive rate. ``n_keys`` shrinks the filter."""
    n_slots = max_filter_slots(df.sparkSession)
    if n_keys is not None:
        n_slots = min(n_slots, n_keys // KEYS_PER_SLOT + MIN_SLOTS)
    slots = build_bloom_filter(
        keys_df.select(xxhash64(*keys_df.columns).alias("hash")), n_slots
    ).toDF("_filter_slot", flag_col)
    joined = df.join(
        broadcast(slots), pmod(key_hash, n_slots) == col("_filter_slot"), "left"
    )
    missing_bits = _bit_mask(key_hash).bitwiseAND(bitwise_not(zeroifnull(flag_col)))
    return joined.withColumn(flag_col, missing_bits == 0).drop("_filter_slot")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key may be in ``keys_df``, using its columns as the key."""
    return (
        flag_candidates(df, xxhash64(*keys_df.columns), keys_df, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``apply_bloom_filter``, for rows that are about to be shuffled anyway.

    ``keys_df`` should be materialized. If it exceeds the filter's capacity, all rows pass.
    """
    return split_by_bloom_filter(df, keys_df)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    ``keys_df`` should be materialized. If it exceeds the filter's capacity, all rows are treated as possible matches.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_KEYS_PER_SLOT * max_filter_slots(df.sparkSession):
        return df, df.limit(0)
    flagged = flag_by_bloom_filter(
        df, xxhash64(*keys_df.columns), keys_df, "_passes", n_keys
    )
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def exceeds_filter_capacity(keys_df: DataFrame) -> bool:
    """Return whether there are too many keys for the filter to be selective. Only large tables need to be counted."""
    capacity = MAX_KEYS_PER_SLOT * max_filter_slots(keys_df.sparkSession)
    if estimate_size_bytes(keys_df) <= capacity:
        return False
    return (
        keys_df.agg(approx_count_distinct(xxhash64(*keys_df.columns))).first()[0]
        > capacity
    )


def max_filter_slots(spark: SparkSession) -> int:
    return max(MAX_BROADCAST_VALUES.of(spark) // 2, MIN_SLOTS)


def build_bloom_filter(hashes: DataFrame, n_slots: int) -> DataFrame:
    """Build a Bloom filter from a single column of hashes, returning each non-empty ``slot`` and its ``bits``."""
    (key_hash,) = map(col, hashes.columns)
    return hashes.groupBy(pmod(key_hash, n_slots).alias("slot")).agg(
        bit_or(_bit_mask(key_hash)).alias("bits")
    )


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_positions),
    )
