"""Burst detection: periods in which a product is rated far more often than usual, as in a campaign for or against it."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    timestamp_micros,
    unix_micros,
)

from trimeter.arguments import require_positive
from trimeter.functions.dates import duration_to_ticks, utc_day
from trimeter.operators.ratings.normalize import (
    normalize_timed_ratings,
    filter_valid_ratings,
)
from trimeter.plans.frames import RangeFrame, add_frame_counts
from trimeter.plans.intervals import range_join, merge_intervals
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import join_summary

_PRODUCT_KEYS = ["product_id"]


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for a burst window. Each rating starts an inclusive ``window``, which qualifies if the product has at
    least ``min_ratings`` in it and at least ``rate_multiple`` times its daily rate: its rating count divided by the
    number of UTC days on which any product was rated.
    """

    window: timedelta = timedelta(hours=24)
    min_ratings: int = 4
    rate_multiple: float = 3

    def __post_init__(self):
        require_positive(
            window=duration_to_ticks(self.window), min_ratings=self.min_ratings
        )
        if not self.rate_multiple >= 0:
            raise ValueError(
                f"rate_multiple cannot be negative, got {self.rate_multiple!r}"
            )


def find_burst_periods(ratings: DataFrame, rule: BurstRule) -> DataFrame:
    """Merge overlapping or adjacent burst windows into periods with ``product_id``, ``started_at`` and ``closed_at``."""
    timed_ratings = filter_valid_ratings(ratings, "rated_at").select(
        "product_id", "rated_at"
    )
    n_days = timed_ratings.select(utc_day("rated_at")).distinct().count()
    windows = add_frame_counts(
        timed_ratings, _PRODUCT_KEYS, "rated_at", RangeFrame(rule.window, ahead=True)
    )
    candidate_windows = windows.filter(col("frame_count") >= rule.min_ratings)
    with_totals = join_summary(
        candidate_windows,
        timed_ratings.groupBy(*_PRODUCT_KEYS).count(),
        _PRODUCT_KEYS,
        "count",
    )
    burst_windows = with_totals.filter(
        col("frame_count") * n_days >= col("count") * rule.rate_multiple
    )
    periods = merge_intervals(
        burst_windows, _PRODUCT_KEYS, "rated_at", "rated_at", gap=rule.window
    )
    closed_at = timestamp_micros(
        unix_micros("span_end") + duration_to_ticks(rule.window)
    )
    return periods.select(
        *_PRODUCT_KEYS,
        col("span_start").alias("started_at"),
        closed_at.alias("closed_at"),
    )


def mark_bursts(ratings: DataFrame, rule: BurstRule) -> DataFrame:
    """Return each timestamped rating with its ``norm_rating`` and the ``started_at`` of its burst, or null if none."""
    periods = materialize(find_burst_periods(ratings, rule), "burst-periods")
    normalized = normalize_timed_ratings(ratings)
    return range_join(
        normalized,
        periods,
        _PRODUCT_KEYS,
        "rated_at",
        "started_at",
        "closed_at",
        "left",
    ).drop("closed_at")


def summarize_bursts(marked_ratings: DataFrame) -> DataFrame:
    """Aggregate ``mark_bursts`` output to one row per burst, with the product's mean ``norm_rating`` outside bursts."""
    mean_norm_rating = avg("norm_rating")
    per_burst = marked_ratings.filter("started_at IS NOT NULL").groupBy(
        *_PRODUCT_KEYS, "started_at"
    )
    baseline = (
        marked_ratings.filter("started_at IS NULL")
        .groupBy(*_PRODUCT_KEYS)
        .agg(mean_norm_rating.alias("quiet_mean_norm_rating"))
    )
    burst_stats = per_burst.agg(
        F.max("rated_at").alias("ended_at"),
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        mean_norm_rating.alias("mean_norm_rating"),
    )
    # No hot keys in this join: bursts per product are bounded by the number of windows that fit in the time range.
    return burst_stats.join(baseline, _PRODUCT_KEYS, "left")
