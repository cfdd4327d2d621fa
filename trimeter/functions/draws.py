"""Deterministic pseudorandom numbers in [0, 1), computed by hashing a seed and a row ID.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42

RandomDraw = Callable[[Column, Column | int], Column]


def portable_draw(row_id: Column, seed: Column | int) -> Column:
    """Return a uniform value from the first 32 bits of the MD5 of ``<seed>:<id>``, reproducible outside Spark.

    With only 32 bits, a sampling probability is effectively rounded up to a multiple of 2^-32.
    """
    return _md5_digits(row_id, seed, 8) / 2.0**32


def fine_portable_draw(row_id: Column, seed: Column | int) -> Column:
    """Return ``portable_draw`` at full 53-bit double precision, for clusters with billions of points."""
    return shiftright(_md5_digits(row_id, seed, 14), 3) / 2.0**53


def fine_draw(row_id: Column, seed: Column | int) -> Column:
    """Return a 53-bit uniform value from ``xxhash64``: much cheaper than MD5, and able to sample a few rows in trillions."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), row_id), 11) / 2.0**53


def _md5_digits(row_id: Column, seed: Column | int, n_digits: int) -> Column:
    digest = md5(concat_ws(":", lit(seed), row_id))
    return conv(substring(digest, 1, n_digits), 16, 10).cast("long")
