"""Helpers for summary tables that are usually, but not always, small, such as one row per cluster."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from trimeter.plans.partitions import estimate_size_bytes
from trimeter.plans.scratch import cached, checkpoint
from trimeter.plans.skew import join_summary
from trimeter.settings import MAX_BROADCAST_VALUES

logger = logging.getLogger(__name__)

BYTES_PER_VALUE = 8


def max_broadcast_rows(table: DataFrame, array_length: int = 0) -> int:
    """Return the broadcast row limit for ``table``, counting its columns plus ``array_length`` elements per row."""
    return MAX_BROADCAST_VALUES.of(table.sparkSession) // (
        len(table.columns) + array_length
    )


def collect_if_small(table: DataFrame, array_length: int = 0) -> pa.Table | None:
    """Collect ``table``, or return None if it exceeds ``max_broadcast_rows``. Fetches at most one extra row."""
    max_rows = max_broadcast_rows(table, array_length)
    collected = table.limit(max_rows + 1).toArrow()
    if collected.num_rows > max_rows:
        logger.info(
            "a table of %s has over %d rows, and is joined instead of broadcast",
            table.columns,
            max_rows,
        )
        return None
    return collected


class KeyedSummary:
    """An aggregate table with one row per key, computed once and joined back to the detail rows.

    Uses a broadcast join if the table is within the broadcast limit, and a skew-safe shuffle join otherwise.
    ``count`` is the name of the column holding the row count per key.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], count: str, array_length: int = 0
    ):
        self.keys = list(keys)
        self._count = count
        # Cache the table during the size check unless it is known to be cheap to recompute.
        is_cheap_to_recompute = estimate_size_bytes(
            table
        ) <= BYTES_PER_VALUE * MAX_BROADCAST_VALUES.of(table.sparkSession)
        with nullcontext() if is_cheap_to_recompute else cached(table):
            self.local = collect_if_small(table, array_length)
            self._source = (
                checkpoint(table.select("*")) if self.local is None else table
            )

    @cached_property
    def table(self) -> DataFrame:
        """The materialized summary, which can be reused without recomputation."""
        if self.local is None:
            return self._source
        return self._source.sparkSession.createDataFrame(
            self.local, self._source.schema
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join the summary columns onto ``df``, dropping rows whose key is not in the summary."""
        if self.local is None:
            return join_summary(df, self.table, self.keys, self._count)
        return df.join(broadcast(self.table), self.keys)


def outer_join_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Full outer join tables that have one row per key, using a single shuffle and null-safe key matching.

    Without keys, combine single-row aggregates into one row.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
