"""Many-to-one joins on skewed data, where a single key may account for most of the rows.

Adaptive query execution does not split a skewed join whose other side ends in an aggregation, as it does
in every "subtract the group's mean" step. This module salts hot keys explicitly instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trimeter.plans.partitions import (
    partitions_for_row_count,
    can_broadcast,
    hint_hash_join_if_fits,
)
from trimeter.settings import (
    MAX_BROADCAST_VALUES,
    ROWS_PER_SALT_BUCKET,
    ROWS_PER_TASK,
    SHUFFLE_PARTITIONS,
)

# The hot key list is capped by the broadcast limit, assuming this many values per key: 250,000 keys by default.
# A key that is not among the top n holds less than 1/n of the rows.
VALUES_PER_HOT_KEY = 16
MIN_HOT_KEYS = 4096

# A hot key gets up to this many salt buckets per shuffle partition, so that hashing distributes them evenly.
SALT_BUCKETS_PER_PARTITION = 8

SALT_COLUMN = "_slice"
_N_SALTS_COLUMN = "_n_slices"


def row_salt(df: DataFrame) -> Column:
    """Return a salt hash that distributes rows, including exact duplicates, and is deterministic across task retries.

    Floating-point and nested columns are excluded, because a recomputed sum can differ in its last digit.
    """
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if dtype not in ("float", "double") and "<" not in dtype
    ]
    return xxhash64(spark_partition_id(), *stable_cols)


def salt_bucket_count(spark: SparkSession, count_col: str) -> Column:
    """Return the number of salt buckets for a key whose row count is in ``count_col``."""
    max_buckets = SALT_BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    return expr(
        f"int(greatest(least(ceil(`{count_col}` / {ROWS_PER_SALT_BUCKET.of(spark)}), {max_buckets}), 1))"
    )


def find_hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the most frequent keys and their salt bucket counts, given the rows per key in ``count_col``."""
    spark = counts.sparkSession
    # Ordering by every column prevents column pruning, so Spark reuses the shuffle behind `counts` instead of rescanning.
    sortable_cols = [name for name, dtype in counts.dtypes if "map<" not in dtype]
    hot_keys = counts.filter(col(count_col) > ROWS_PER_SALT_BUCKET.of(spark)).orderBy(
        desc(count_col), *sortable_cols
    )
    max_hot_keys = max(
        MAX_BROADCAST_VALUES.of(spark) // VALUES_PER_HOT_KEY, MIN_HOT_KEYS
    )
    return hot_keys.limit(max_hot_keys).select(
        *keys, salt_bucket_count(spark, count_col).alias(_N_SALTS_COLUMN)
    )


def split_by_key_skew(
    df: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    n_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of non-skewed keys, repartitioned by key, and the rows of hot keys, left unshuffled.

    Any number of per-key windows and aggregations can then run on the first part without another shuffle. Passing
    ``counts`` (a ``count`` per key; the largest applies if there are several) or ``n_rows`` each saves a scan of ``df``.
    """
    hot_keys = find_hot_keys(
        df.groupBy(*keys).count() if counts is None else counts, keys, "count"
    ).select(*keys)
    broadcast_keys = broadcast(
        df.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
    )
    n_tasks = partitions_for_row_count(df, df.count() if n_rows is None else n_rows)
    return df.join(broadcast_keys, list(keys), "anti").repartition(
        n_tasks, *keys
    ), df.join(broadcast_keys, list(keys), "semi")


def add_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``SALT_COLUMN`` to the many side of a join: a hashed salt bucket for hot keys, and 0 for all others."""
    salt = when(col(_N_SALTS_COLUMN).isNull(), 0).otherwise(
        pmod(row_salt(df), col(_N_SALTS_COLUMN)).cast("int")
    )
    return (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn(SALT_COLUMN, salt)
        .drop(_N_SALTS_COLUMN)
    )


def replicate_for_salts(table: DataFrame, n_salts: Column) -> DataFrame:
    """Add ``SALT_COLUMN`` to the lookup side of a join, replicating each row once per salt bucket of its key."""
    return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join each row to its key's ``summary`` row, using the row count in ``count_col`` to detect hot keys."""
    if can_broadcast(summary):
        return df.join(broadcast(summary), list(keys))
    return salted_join(
        df, summary, keys, "inner", find_hot_keys(summary, keys, count_col)
    )


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame | None = None,
    condition: Column | None = None,
    table_rows: int = 0,
) -> DataFrame:
    """Inner or left join ``df`` to ``table`` on ``keys`` and an optional ``condition``, using a broadcast or salted join.

    Hot keys are found by counting ``df``, unless ``counts`` provides each key's ``count`` more cheaply. Pass the row
    count of ``table`` as ``table_rows`` if it may be much larger in memory than the optimizer estimates.
    """
    if table_rows <= ROWS_PER_TASK.of(df.sparkSession) and can_broadcast(table):
        return _join_with_condition(df, broadcast(table), keys, how, condition)
    hot_keys = find_hot_keys(
        df.groupBy(*keys).count() if counts is None else counts, keys, "count"
    )
    return salted_join(df, table, keys, how, hot_keys, condition, table_rows)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    condition: Column | None = None,
    table_rows: int = 0,
) -> DataFrame:
    """Run an inner or left shuffle join, regardless of input size, salting ``hot_keys`` to spread them across tasks.

    If given, ``table_rows`` determines how many partitions ``table`` is split into.
    """
    replicated = replicate_for_salts(
        table.join(broadcast(hot_keys), list(keys), "left"),
        coalesce(_N_SALTS_COLUMN, lit(1)),
    )
    salted, replicated = add_salt(df, hot_keys, keys), replicated.drop(_N_SALTS_COLUMN)
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    if table_rows > rows_per_task:
        n_tasks = partitions_for_row_count(df, table_rows)
        salted, replicated = (
            side.repartition(n_tasks, *keys, SALT_COLUMN)
            for side in (salted, replicated)
        )
        # A hash table cannot spill, so use a sort-merge join if the partitions are still too large.
        replicated = replicated.hint(
            "shuffle_hash" if table_rows <= n_tasks * rows_per_task else "merge"
        )
    else:
        replicated = hint_hash_join_if_fits(replicated, as_large_as=table)
    return _join_with_condition(
        salted, replicated, [*keys, SALT_COLUMN], how, condition
    ).drop(SALT_COLUMN)


def _join_with_condition(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return df.join(table, list(keys), how)
    key_aliases = {key: f"_twin_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())
