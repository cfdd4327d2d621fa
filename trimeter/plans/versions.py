"""Build SCD Type 2 version histories from change logs, and join them on overlapping validity periods.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version). The
version valid at a given time has the same values that ``join_as_of`` returns from the log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from trimeter.arguments import require_distinct_columns
from trimeter.functions.conditions import all_not_null
from trimeter.functions.dates import time_to_ticks
from trimeter.plans.intervals import join_overlapping_intervals
from trimeter.plans.running import RunningAggregate, running
from trimeter.plans.scratch import materialize, working_tables

VALIDITY_COLUMNS = ("valid_from", "valid_to")

_MAX_TICK = 2**63 - 1


def build_version_history(
    change_log: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the ``keys``, value columns and validity period for each interval in which the values are unchanged.

    Entries with the same key and ``time_col`` are deduplicated to the lowest values, and an entry that repeats the
    previous state does not start a new version. Entries with a null key or time are ignored; null values are valid
    states. A hot key's history is split across tasks, which ``lag`` and ``lead`` partitioned by key would not do.
    """
    value_cols = change_log.drop(*keys, time_col).columns
    if not value_cols:
        raise ValueError("the log needs a column beside its keys and its time")
    require_distinct_columns([*keys, *value_cols], VALIDITY_COLUMNS)
    grouped = change_log.filter(all_not_null(*keys, time_col)).groupBy(
        *keys, col(time_col).alias("valid_from")
    )
    states = grouped.agg(F.min(struct(*value_cols)).alias("_state"))
    lag_aggs = {
        "_previous": RunningAggregate(
            F.max, struct("_ticks", "_state"), with_ties=False
        )
    }
    with working_tables(change_log.sparkSession) as store:
        with_previous = running(
            store(states.withColumn("_ticks", time_to_ticks(states, "valid_from"))),
            keys,
            "_ticks",
            lag_aggs,
        )
        changes = materialize(
            with_previous.filter("NOT _previous._state <=> _state").drop("_previous"),
            "changes",
        )
    lead_aggs = {
        "valid_to": RunningAggregate(
            F.min, col("valid_from"), with_ties=False, later=True
        )
    }
    return running(changes, keys, "_ticks", lead_aggs).select(
        *keys, "_state.*", *VALIDITY_COLUMNS
    )


def join_versions(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two version histories on ``keys``, returning each overlapping pair once with its shared validity period.

    Adjacent versions do not overlap. Both inputs are scanned several times, so materialize them first.
    """
    left_cols = left.drop(*VALIDITY_COLUMNS).columns
    right_cols = right.drop(*keys, *VALIDITY_COLUMNS).columns
    bound_cols = ("_first_left", "_last_left"), ("_first_right", "_last_right")
    pairs = join_overlapping_intervals(
        _with_tick_bounds(left, "left"),
        _with_tick_bounds(right, "right"),
        keys,
        *bound_cols,
    )
    # `least` skips nulls, so the overlap is open-ended only if both versions are.
    valid_from = greatest("_from_left", "_from_right")
    valid_to = least("_to_left", "_to_right")
    return pairs.select(
        *left_cols,
        *right_cols,
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def _with_tick_bounds(versions: DataFrame, side: str) -> DataFrame:
    """Add inclusive tick bounds for each period, and rename the validity columns with the join ``side`` as suffix."""
    last_tick = coalesce(time_to_ticks(versions, "valid_to") - 1, lit(_MAX_TICK))
    with_bounds = versions.withColumns(
        {
            f"_first_{side}": time_to_ticks(versions, "valid_from"),
            f"_last_{side}": last_tick,
        }
    )
    return with_bounds.withColumnsRenamed(
        {"valid_from": f"_from_{side}", "valid_to": f"_to_{side}"}
    )
