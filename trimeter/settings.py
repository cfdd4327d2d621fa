"""Tuning settings read from the Spark session config. They affect query plans but never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# An aggregate is broadcast only if it holds at most this many values (32 MB of doubles).
MAX_BROADCAST_VALUES = Setting("spark.trimeter.maxBroadcastValues", 4_000_000)

# A key with more rows than this is treated as skewed and salted across several tasks.
ROWS_PER_SALT_BUCKET = Setting("spark.trimeter.rowsPerSlice", 10_000)

# Approximate maximum rows per bucket in a bucketed table. A bucket is the smallest unit that a lookup reads.
ROWS_PER_BUCKET = Setting("spark.trimeter.rowsPerBucket", 1_000_000)

# Approximate maximum rows per sort or hash task. Applies only where rows are counted up front.
ROWS_PER_TASK = Setting("spark.trimeter.rowsPerTask", 500_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


@contextmanager
def temporarily(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Override session config values within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
