"""Streaming sessionization of ratings, with a watermark that bounds state size without dropping late data.

Spark's built-in session windows drop rows that arrive behind the watermark. Here the watermark only determines where a
session is stored. Visits in open sessions are kept in a small state table that each batch overwrites. Once the
watermark passes a session by more than the gap, its visits are evicted to an archive bucketed by user and sorted by
time. On-time ratings cannot affect archived sessions, so a batch without late data never reads the archive. A late
rating reopens the nearby archived sessions, which are updated and evicted again.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, signum, unix_micros, when

from trimeter.functions.dates import duration_to_ticks
from trimeter.operators.ratings.sessions import (
    SESSION_GAP,
    SESSION_KEYS,
    sum_rating_totals,
    ratings_to_visits,
    summarize_sessions,
    merge_visits,
)
from trimeter.plans.scratch import Materializer, working_tables
from trimeter.plans.skew import skew_aware_join
from trimeter.sinks.buckets import BucketedTable
from trimeter.sinks.tables import MergedTable, StoredTable
from trimeter.streaming.live import LiveTable

WATERMARK_DELAY = timedelta(hours=6)


class StreamingRaterSessions(LiveTable):
    """Incrementally maintain the result of ``sessionize_ratings`` over all ratings, including late arrivals.

    The watermark trails the latest ``rated_at`` by ``delay``. The delay trades state size against archive lookups and
    does not affect the result. Both ``delay`` and ``gap`` must stay fixed for the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(spark, folder)
        self._gap = duration_to_ticks(gap)
        self._delay = duration_to_ticks(delay)
        # Holds open visits, plus the last batch's evictions and retractions (rows with negative counts).
        self._state = StoredTable(spark, f"{folder}/state")
        self._archive = BucketedTable(
            spark,
            f"{folder}/archive",
            _sum_visit_deltas,
            "user_id",
            order="ended_at",
            fan_in=10,
            seldom_repeat=True,
        )
        self.result = MergedTable(spark, f"{folder}/sessions", self._net_sessions)

    def read(self) -> DataFrame:
        return summarize_sessions(self.result.read().filter(self._is_current()))

    def open_sessions(self) -> DataFrame:
        """Return the sessions that an on-time rating could still extend."""
        return summarize_sessions(
            self.result.read().filter(col("open_in") == len(self.result.loads))
        )

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        """Commit the batch's changes to the state first, so a retry never reads a partially updated archive."""
        if load_id not in self._state.loads:
            with working_tables(self.spark) as materialize:
                self._state.replace(
                    self._next_state(ratings_to_visits(batch_df), materialize), load_id
                )
        state_df = self._state.read()
        self._archive.merge(state_df.filter("NOT is_open").drop("is_open"), load_id)
        open_in = when(col("is_open"), len(self._state.loads))
        changes = state_df.withColumns(
            {"open_in": open_in, "n_products": signum("n_ratings").cast("long")}
        )
        self.result.merge(changes.drop("is_open", "product_id"), load_id)

    def _next_state(
        self, new_visits: DataFrame, materialize: Materializer
    ) -> DataFrame:
        open_visits = (
            self._state.read().filter("is_open").drop("is_open")
            if self._state.loads
            else new_visits.limit(0)
        )
        user_stats = materialize(self._summarize_users(new_visits, open_visits))
        min_late_ts, max_ts, n_visits = user_stats.agg(
            F.min("first_late"), F.max("latest"), F.sum("count")
        ).first()
        visit_counts = user_stats.select("user_id", "count")
        reopened_visits = new_visits.limit(0)
        if min_late_ts is not None:
            late_users = user_stats.filter("first_late IS NOT NULL")
            reopened_visits = materialize(self._archived_near(late_users, min_late_ts))
            n_visits += reopened_visits.count()
            late_user_counts = late_users.select("user_id", "count").union(
                reopened_visits.select("user_id", lit(1))
            )
            visit_counts = visit_counts.union(
                late_user_counts.groupBy("user_id").sum("count")
            )
        merged_visits = merge_visits(
            new_visits.unionByName(open_visits).unionByName(reopened_visits),
            self._gap,
            visit_counts,
            n_visits or 0,
            materialize,
        )
        is_open = unix_micros("ended_at") + self._gap + self._delay >= lit(max_ts)
        retraction_cols = {
            "n_ratings": -col("n_ratings"),
            "total": -col("total"),
            "is_open": lit(False),
        }
        return merged_visits.withColumn("is_open", is_open).unionByName(
            reopened_visits.withColumns(retraction_cols)
        )

    def _summarize_users(
        self, new_visits: DataFrame, open_visits: DataFrame
    ) -> DataFrame:
        """Compute per-user stats for batch planning in one pass: visit count, latest time and late-data time range."""
        end_ts = unix_micros("ended_at")
        watermark = (
            open_visits.agg(F.max(end_ts) - self._delay).first()[0]
            if self._state.loads
            else None
        )
        flagged_visits = new_visits.withColumn(
            "late", when(end_ts < lit(watermark), end_ts)
        )
        visits = flagged_visits.unionByName(open_visits, allowMissingColumns=True)
        late_range_aggs = F.min("late").alias("first_late"), F.max("late").alias(
            "last_late"
        )
        return visits.groupBy("user_id").agg(
            count("*").alias("count"), F.max(end_ts).alias("latest"), *late_range_aggs
        )

    def _archived_near(self, late_users: DataFrame, min_late_ts: int) -> DataFrame:
        """Return the visits of archived sessions within one gap of the time range of each user's late ratings."""
        start_ts = unix_micros("started_at")
        end_ts = unix_micros("ended_at")
        late_ranges = late_users.select("user_id", "first_late", "last_late")
        candidate_visits = self._archive.look_up_unmerged(late_ranges).filter(
            f"ended_at >= timestamp_micros({min_late_ts - self._gap})"
        )
        is_within_gap = (end_ts >= col("first_late") - self._gap) & (
            start_ts <= col("last_late") + self._gap
        )
        return _sum_visit_deltas(
            skew_aware_join(
                candidate_visits,
                late_ranges,
                ["user_id"],
                "inner",
                condition=is_within_gap,
            )
        )

    def _is_current(self) -> Column:
        """Return a predicate that excludes stale rows of open sessions, which every batch rewrites."""
        return isnull("open_in") | (col("open_in") >= len(self.result.loads))

    def _net_sessions(self, changes: DataFrame) -> DataFrame:
        return sum_rating_totals(
            changes.filter(self._is_current()), [*SESSION_KEYS, "open_in"], "n_products"
        )


def _sum_visit_deltas(changes: DataFrame) -> DataFrame:
    return sum_rating_totals(changes, [*SESSION_KEYS, "product_id"])
