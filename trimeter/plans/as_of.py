"""As-of join: match each row to the row of another table that was in effect at its time.

Non-matching pairs are never generated. Both tables are unioned into one timeline per key, where the match is a running
minimum. The cost is therefore one shuffle and a sort regardless of history length, and a hot key is split into time
ranges that each receive the single entry in effect at their boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, struct, when

from trimeter.arguments import require_distinct_columns
from trimeter.functions.conditions import all_not_null
from trimeter.functions.dates import Duration, duration_to_ticks, time_to_ticks
from trimeter.plans.running import RunningAggregate, running

SIDES_BY_DIRECTION = {
    "backward": ["_earlier"],
    "forward": ["_later"],
    "nearest": ["_earlier", "_later"],
}


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    direction: str = "backward",
    allow_exact_matches: bool = True,
    tolerance: Duration | None = None,
) -> DataFrame:
    """Return every ``left`` row, duplicates included, with the non-key columns of its match in ``right``, or nulls.

    - ``backward`` takes the latest right row at or before ``left_time_col``, ``forward`` the earliest at or after it,
      and ``nearest`` the closer of those two, or the earlier on a tie.
    - Among right rows with the same ``right_time_col``, the lowest is used, comparing columns from left to right.
    - If ``allow_exact_matches`` is false, right rows with exactly the left row's time are skipped.
    - A right row that is more than ``tolerance`` away does not match.

    Time columns may be timestamps, dates or integers. A null key or time never matches.
    """
    if direction not in SIDES_BY_DIRECTION:
        raise ValueError(
            f"direction must be one of {', '.join(SIDES_BY_DIRECTION)}, got {direction!r}"
        )
    right_cols = right.drop(*keys).columns
    require_distinct_columns(left.columns, right_cols)
    is_joinable = all_not_null(*keys, left_time_col)
    left_events = left.filter(is_joinable).withColumn(
        "_ticks", time_to_ticks(left, left_time_col)
    )
    right_events = right.filter(all_not_null(*keys, right_time_col)).select(
        *keys,
        time_to_ticks(right, right_time_col).alias("_ticks"),
        struct(*right_cols).alias("_entry"),
    )
    aggregates = {
        side: _nearest_entry_fold(side == "_later", allow_exact_matches)
        for side in SIDES_BY_DIRECTION[direction]
    }
    timeline = running(
        left_events.unionByName(right_events, allowMissingColumns=True),
        keys,
        "_ticks",
        aggregates,
    )

    candidates = [_entry_with_distance(side) for side in aggregates]
    match = least(*candidates) if len(candidates) > 1 else candidates[0]
    if tolerance is not None:
        match = when(match["distance"] <= duration_to_ticks(tolerance), match)
    joined_df = timeline.filter("_entry IS NULL").select(
        *left.columns, *(match["entry"][name].alias(name) for name in right_cols)
    )
    return joined_df.unionByName(left.filter(~is_joinable), allowMissingColumns=True)


def _nearest_entry_fold(
    is_forward: bool, allow_exact_matches: bool
) -> RunningAggregate:
    candidate = struct(
        _directed_time(is_forward).alias("place"), col("_entry").alias("entry")
    )
    return RunningAggregate(
        F.min, when(isnotnull("_entry"), candidate), allow_exact_matches, is_forward
    )


def _entry_with_distance(side: str) -> Column:
    candidate = col(side)
    is_forward = side == "_later"
    distance = (candidate["place"] - _directed_time(is_forward)).alias("distance")
    return when(
        isnotnull(candidate),
        struct(
            distance, lit(is_forward).alias("later"), candidate["entry"].alias("entry")
        ),
    )


def _directed_time(is_forward: bool) -> Column:
    """Return the time in ticks, signed so that it increases in the search direction."""
    return col("_ticks") if is_forward else -col("_ticks")
