"""Range joins, overlap joins and merging for closed time intervals (both endpoints inclusive)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
)

from trimeter.arguments import require_distinct_columns
from trimeter.functions.conditions import all_not_null
from trimeter.functions.dates import Duration, duration_to_ticks, time_to_ticks
from trimeter.plans.scratch import Materializer
from trimeter.plans.skew import find_hot_keys, skew_aware_join, join_summary, row_salt

# Interval lengths grow by a factor of 2^4 per level. A level's bins are 2^2 times as wide as its shortest intervals.
BITS_PER_LEVEL = 4
BIN_BITS = 2


def range_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every interval of the same key that contains its ``time_col``; ``left`` keeps unmatched rows.

    Joining on the key alone would compare every row of a key with all of its intervals. Instead, each interval is
    assigned a level by length and exploded into the bins it overlaps (at most five), and each row probes one bin per
    level in use. This gives an equi-join on bins with no duplicate matches, in which a long interval does not slow down
    the short ones. Skewed bins are salted across tasks.

    ``intervals`` may contain overlaps and duplicates, and should be cheap to recompute. Nulls never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, got {how!r}")
    interval_cols = intervals.drop(*keys).columns
    require_distinct_columns(df.columns, interval_cols)
    start = time_to_ticks(intervals, start_col)
    end = time_to_ticks(intervals, end_col)
    levelled = intervals.filter(
        all_not_null(*keys, start_col, end_col) & (start <= end)
    ).withColumn("_shift", _bin_shift(start, end))
    binned = levelled.withColumn(
        "_bin", explode(sequence(_bin_index(start), _bin_index(end)))
    )
    # Lengths fit in 64 bits, so at most 16 levels are collected.
    level_counts = dict(binned.groupBy("_shift").count().collect())
    shifts = list(level_counts) or [BIN_BITS]

    probes = df.withColumn("_salt", row_salt(df)).withColumn(
        "_shift", explode(lit(shifts))
    )
    probes = probes.withColumn("_bin", _bin_index(time_to_ticks(df, time_col)))
    in_range = time_to_ticks(df, time_col).between(start, end)
    # Only hot keys can have skewed bins. Counting the bins of all keys would keep nearly every probe row in memory.
    hot_keys = find_hot_keys(df.groupBy(*keys).agg(count("*").alias("_n")), keys, "_n")
    join_keys = [*keys, "_shift", "_bin"]
    counts = (
        (probes.join(broadcast(hot_keys), list(keys), "semi") if keys else probes)
        .groupBy(*join_keys)
        .count()
    )
    joined = skew_aware_join(
        probes,
        binned,
        join_keys,
        how,
        counts,
        in_range,
        table_rows=sum(level_counts.values()),
    )
    if how == "left" and len(shifts) > 1:
        is_match = isnotnull(start_col)
        # Keep one unmatched probe per row, then drop it if the row matched on another level.
        has_match = bool_or(is_match).over(Window.partitionBy("_salt", *keys, time_col))
        flagged = joined.filter(is_match | (col("_shift") == min(shifts))).withColumn(
            "_has_match", has_match
        )
        joined = flagged.filter(is_match | ~col("_has_match"))
    return joined.select(*df.columns, *interval_cols)


def join_overlapping_intervals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Return each pair of overlapping intervals with the same key once. The bounds name each side's start and end columns.

    Two intervals overlap if and only if one contains the start of the other, so this runs ``range_join`` in both
    directions and counts equal starts only in the first. No deduplication is needed, and duplicate input rows are
    preserved. Intervals that have a null or end before they start never match. Both inputs should be cheap to recompute.
    """
    (left_start, left_end), (right_start, right_end) = left_bounds, right_bounds
    left = left.filter(col(left_start) <= col(left_end))
    right = right.filter(col(right_start) <= col(right_end))
    left_later = range_join(left, right, keys, left_start, *right_bounds)
    right_later = range_join(right, left, keys, right_start, *left_bounds)
    return left_later.unionByName(
        right_later.filter(
            time_to_ticks(right, right_start) > time_to_ticks(left, left_start)
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Duration,
) -> DataFrame:
    """Merge intervals that are at most ``gap`` apart, returning the ``keys``, ``span_start`` and ``span_end`` of each span.

    For point events, pass the same column as start and end. Nulls are not allowed. Intervals that start in the same
    gap-sized time slot are pre-aggregated before the shuffle, so even a hot key sends only one row per slot to its task.
    """
    return (
        _slots(intervals, keys, start_col, end_col, gap)
        .select(*keys, "span_start", "span_end")
        .distinct()
    )


def with_merged_spans(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Duration,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Add to each interval the ``span_start`` and ``span_end`` of its span, as computed by ``merge_intervals``.

    Without a ``materializer``, a shuffle join computes the spans twice: once to join and once to detect skewed slots.
    """
    slots = _slots(intervals, keys, start_col, end_col, gap)
    with_slot = intervals.withColumn("_slot", _slot_start(intervals, start_col, gap))
    joined = join_summary(
        with_slot,
        materializer(slots) if materializer else slots,
        [*keys, "_slot"],
        "_n",
    )
    return joined.select(*intervals.columns, "span_start", "span_end")


def with_merged_spans_by_key(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Duration,
) -> DataFrame:
    """Like ``with_merged_spans``, for data without hot keys: each key is processed in one task, with at most one shuffle."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(time_to_ticks(intervals, end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = (
        time_to_ticks(intervals, start_col) - prev_max_end <= duration_to_ticks(gap)
    ).eqNullSafe(True)
    marked = intervals.withColumn("_opens", when(~continues_span, col(start_col)))
    with_span_start = marked.withColumn("span_start", F.max("_opens").over(window))
    span_end = F.max(end_col).over(Window.partitionBy(*keys, "span_start"))
    return with_span_start.select(
        *intervals.columns, "span_start", span_end.alias("span_end")
    )


def _bin_shift(start: Column, end: Column) -> Column:
    """Return log2 of the interval's bin width. Rounding may put an interval on an adjacent level, which is harmless."""
    length_bits = least(log2(end.cast("double") - start + 1), lit(63))
    return (floor(length_bits / BITS_PER_LEVEL) * BITS_PER_LEVEL + BIN_BITS).cast("int")


def _bin_index(ticks: Column) -> Column:
    return call_function("shiftright", ticks, col("_shift"))


def _slot_start(intervals: DataFrame, start_col: str, gap: Duration) -> Column:
    ticks = time_to_ticks(intervals, start_col)
    return ticks - pmod(ticks, duration_to_ticks(gap) + 1)


def _slots(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Duration,
) -> DataFrame:
    slots = intervals.groupBy(
        *keys, _slot_start(intervals, start_col, gap).alias("_slot")
    ).agg(
        count("*").alias("_n"),
        F.min(start_col).alias("_start"),
        F.max(end_col).alias("_end"),
    )
    return with_merged_spans_by_key(slots, keys, "_start", "_end", gap).drop(
        "_start", "_end"
    )
