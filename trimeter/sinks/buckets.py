"""Parquet tables hash-bucketed by a single key, so that key lookups read only the matching files.

Each directory's bucket count is a power of two chosen from its size. Bucket IDs are numbered like the nodes of a binary
tree: bucket 1 covers all keys, and bucket b covers the keys of buckets 2b and 2b + 1. An ID therefore maps to the same
keys in every directory, so directories of very different sizes can be queried together without layout metadata.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from trimeter.arguments import require_distinct_columns
from trimeter.plans.partitions import estimate_size_bytes
from trimeter.plans.sieve import apply_bloom_filter
from trimeter.plans.skew import skew_aware_join
from trimeter.settings import ROWS_PER_BUCKET
from trimeter.sinks.files import list_dir
from trimeter.sinks.tables import MergedTable, read_table_metadata, save_table

BUCKET_COLUMN = "key_bucket"

# A directory has at most 2^16 buckets, which bounds the number of bucket IDs that a lookup collects to the driver.
MAX_BUCKET_BITS = 16

# A write-once lookup table gets at least 2^5 buckets, regardless of its size.
MIN_SAVED_BUCKET_BITS = 5

MIN_BYTES_PER_ROW = 8


def choose_bucket_bits(df: DataFrame, distinct: bool = False) -> int:
    """Return log2 of the bucket count needed to meet ``ROWS_PER_BUCKET``. Only large inputs trigger a row count.

    With ``distinct``, duplicate rows count once, using an approximate distinct count to avoid shuffling the rows.
    """
    rows_per_bucket = ROWS_PER_BUCKET.of(df.sparkSession)
    if estimate_size_bytes(df) <= rows_per_bucket * MIN_BYTES_PER_ROW:
        return 0
    n_rows = (
        df.agg(approx_count_distinct(xxhash64(*df.columns))).first()[0]
        if distinct
        else df.count()
    )
    return min((max(n_rows - 1, 0) // rows_per_bucket).bit_length(), MAX_BUCKET_BITS)


def write_buckets(
    df: DataFrame, path: str, key: str, depth: int, order: str | None = None
) -> None:
    """Write ``df`` to a new directory of 2^``depth`` buckets, sorting each file by ``order`` (default: ``key``).

    A bucket containing a skewed key is written by several tasks.
    """
    if depth not in range(MAX_BUCKET_BITS + 1):
        raise ValueError(
            f"depth must be an integer from 0 to {MAX_BUCKET_BITS}, got {depth!r}"
        )
    if depth:
        _repartition_by_bucket(df, key, depth, order or key).write.partitionBy(
            BUCKET_COLUMN
        ).parquet(path)
    # A partitioned write of an empty DataFrame produces no data files, which would lose the schema.
    if not depth or not _list_bucket_ids(df.sparkSession, path):
        df.sortWithinPartitions(order or key).write.parquet(f"{path}/{BUCKET_COLUMN}=1")


def read_buckets(
    directories: Sequence[str], schema: StructType, keys_df: DataFrame
) -> DataFrame:
    """Read all rows for the keys in the single-column ``keys_df``, possibly with all rows of a few false-positive keys.

    Non-matching buckets are pruned, and the remaining rows pass through a Bloom filter without being shuffled.
    """
    spark, (key,) = keys_df.sparkSession, keys_df.columns
    keys_df = keys_df.select(col(key).cast(schema[key].dataType))
    buckets = [
        (directory, bucket_id)
        for directory in directories
        for bucket_id in _list_bucket_ids(spark, directory)
    ]
    depth = max((bucket_id for _, bucket_id in buckets), default=1).bit_length() - 1
    leaf_ids = (
        keys_df.select(_bucket_id(col(key), depth)).distinct().toArrow()[0].to_pylist()
        if depth
        else [1]
    )
    ids_to_read = {
        bucket_id >> shift for bucket_id in leaf_ids for shift in range(depth + 1)
    }
    paths = [
        f"{directory}/{BUCKET_COLUMN}={bucket_id}"
        for directory, bucket_id in buckets
        if bucket_id in ids_to_read
    ]
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    if depth and leaf_ids:
        # Avoid partial results for a false-positive key whose coarse bucket is read but whose finer bucket is pruned.
        predicate = f"{BUCKET_COLUMN} IN ({', '.join(map(str, leaf_ids))})"
        df = (
            df.withColumn(BUCKET_COLUMN, _bucket_id(col(key), depth))
            .filter(predicate)
            .drop(BUCKET_COLUMN)
        )
    return apply_bloom_filter(df, keys_df)


def save_bucketed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Save ``df`` bucketed by ``key`` via ``save_table``, for use by ``lookup_bucketed_table`` or any Parquet reader."""
    require_distinct_columns(df.columns, [BUCKET_COLUMN])
    bucketed_df = _repartition_by_bucket(
        df, key, max(choose_bucket_bits(df), MIN_SAVED_BUCKET_BITS), key
    )
    return save_table(
        bucketed_df, path, [key, df.schema.json()], partitionBy=BUCKET_COLUMN
    ).drop(BUCKET_COLUMN)


def lookup_bucketed_table(path: str, keys_df: DataFrame) -> DataFrame:
    """Return exactly the ``save_bucketed_table`` rows whose key is in the single-column ``keys_df``. Nulls never match."""
    key, schema = read_table_metadata(keys_df.sparkSession, path)
    schema = StructType.fromJson(json.loads(schema))
    distinct_keys_df = (
        keys_df.toDF(key).select(col(key).cast(schema[key].dataType)).distinct()
    )
    return skew_aware_join(
        read_buckets([path], schema, distinct_keys_df), distinct_keys_df, [key], "inner"
    ).select(*schema.names)


class BucketedTable(MergedTable):
    """An upsert table whose directories are bucketed by ``key``, one of its primary key columns.

    Lookup cost scales with the number of keys rather than the table size. A large merge counts its input rows to
    choose the bucket count, so pass ``depth`` if the input is expensive to compute twice.

    Combining a batch and bucketing it each require a shuffle. Set ``seldom_repeat`` when duplicates are too rare to
    justify the first shuffle: bucketed batches are then written as is, and combined only on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        key: str,
        order: str | None = None,
        fan_in: int = 3,
        seldom_repeat: bool = False,
    ):
        super().__init__(spark, path, combine, fan_in)
        self._key = key
        self._order = order
        self._seldom_repeat = seldom_repeat

    def read(self) -> DataFrame:
        return (
            self._combine(self.read_unmerged())
            if self._seldom_repeat
            else super().read()
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``read()`` matching the key column of ``keys_df``, possibly with false positives."""
        return self._combine(self.look_up_unmerged(keys_df))

    def look_up_unmerged(self, keys_df: DataFrame) -> DataFrame:
        """Like ``look_up``, but return the matching rows of ``read_unmerged()``."""
        self._schema = self._schema or self.read_newest().schema
        return read_buckets(self.folders(), self._schema, keys_df.select(self._key))

    def _write(self, df: DataFrame, path: str, depth: int | None = None) -> StructType:
        depth = choose_bucket_bits(df) if depth is None else depth
        is_compaction = (len(self.loads) + 1) % self._fan_in == 0
        output_df = self._combine(df)
        if self._seldom_repeat and depth and not is_compaction:
            output_df = df.select(
                *(col(field.name).cast(field.dataType) for field in output_df.schema)
            )
        write_buckets(output_df, path, self._key, depth, self._order)
        return output_df.schema


def _repartition_by_bucket(
    df: DataFrame, key: str, depth: int, order: str
) -> DataFrame:
    bucketed_df = df.withColumn(BUCKET_COLUMN, _bucket_id(col(key), depth))
    return bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN, order
    )


def _bucket_id(key: Column, depth: int) -> Column:
    """Derive the bucket ID from the middle bits of the key's hash, since the Bloom filter uses the high and low bits."""
    leaf_id = pmod(shiftright(xxhash64(key), MAX_BUCKET_BITS), 1 << MAX_BUCKET_BITS) + (
        1 << MAX_BUCKET_BITS
    )
    return shiftright(leaf_id, MAX_BUCKET_BITS - depth)


def _list_bucket_ids(spark: SparkSession, directory: str) -> list[int]:
    names = list_dir(spark, directory)
    if any(name.endswith(".parquet") for name in names):
        raise ValueError(
            f"{directory} is not laid out in buckets; build the table again in a new folder"
        )
    return [
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{BUCKET_COLUMN}=")
    ]
