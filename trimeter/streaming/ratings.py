"""Streaming tables for rating ingestion, ranking and aggregation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from trimeter.arguments import require_positive
from trimeter.functions.dates import utc_day
from trimeter.incremental.ratings import (
    RatingHistory,
    merge_totals,
    to_partial_totals,
    mean_from_totals,
    score_pairs,
)
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.operators.ratings.ranking import Shortlist, select_top_scores
from trimeter.plans.concurrency import run_concurrently
from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.scratch import cached, working_tables
from trimeter.sinks.tables import MergedTable, StoredTable
from trimeter.sources.lines import get_rejected_lines
from trimeter.sources.ratings import accepted_ratings, parse_rating_lines
from trimeter.streaming.live import (
    ROCKSDB_STATE_CONF,
    LiveTable,
    StreamingAggregateTable,
    aggregate_stream,
)


class RatingIngestion(LiveTable):
    """Parses a stream of raw lines into typed ``ratings``, a ``quarantine`` of invalid lines, and per-user means."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = StoredTable(spark, f"{folder}/ratings")
        self.quarantine = StoredTable(spark, f"{folder}/rejected")
        self.result = MergedTable(
            spark, f"{folder}/users", lambda df: merge_totals(df, ["user_id"])
        )

    def read(self) -> DataFrame:
        return self.result.read().select(
            "user_id", "n_ratings", mean_from_totals().alias("mean_rating")
        )

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(
            parse_rating_lines(repartition_small_input(batch_df, "line_id"))
        ) as parsed_df:
            ratings_df = accepted_ratings(parsed_df)
            self.quarantine.append(get_rejected_lines(parsed_df), load_id)
            self.ratings.append(ratings_df, load_id)
            self.result.merge(to_partial_totals(ratings_df).drop("product_id"), load_id)


class StreamingTopProducts(LiveTable):
    """Maintains the ``top_t`` products, re-ranking after each batch because new ratings shift their users' means.

    Only the few candidate users whose maximum rating is far enough above their mean can affect the ranking. A stored
    shortlist of them is updated from each batch, so only the buckets of the batch's users and the candidates are read.
    All users are merged again only if the shortlist is no longer guaranteed to contain every candidate.
    """

    def __init__(self, spark: SparkSession, folder: str, top_t: int):
        require_positive(top_t=top_t)
        super().__init__(spark, folder)
        self._top_t = top_t
        self._history = RatingHistory(spark, f"{folder}/history")
        self._shortlist = StoredTable(spark, f"{folder}/shortlist")
        self.result = StoredTable(spark, f"{folder}/top")

    def has_applied(self, load_id: str) -> bool:
        return (
            super().has_applied(load_id)
            and load_id in self._shortlist.loads
            and self._history.has(load_id)
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df).select("user_id", "product_id", "rating")

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        with working_tables(self.spark) as materialize:
            totals_df = materialize(to_partial_totals(batch_df))
            if self._shortlist.loads and self._history.dwarfs(totals_df):
                self._history.add(totals_df, load_id)
                self._rank_shortlisted(totals_df, load_id)
            if not self.has_applied(load_id):
                self._history.add(
                    totals_df, load_id, meanwhile=partial(self._rank_all, load_id)
                )

    def _rank_shortlisted(self, totals_df: DataFrame, load_id: str) -> None:
        """Re-rank from the shortlist and the batch's users. No-op unless they provably include every candidate."""
        if (shortlist_row := self._shortlist.read().first()) is None:
            return
        users_df = (
            self._shortlist.read()
            .drop("ceiling")
            .unionByName(self._history.users(totals_df))
        )
        latest_values = (
            max_by(name, "n_ratings").alias(name)
            for name in users_df.drop("user_id").columns
        )
        shortlist = Shortlist.of(
            users_df.groupBy("user_id").agg(*latest_values), shortlist_row["ceiling"]
        )
        if (candidates := shortlist.contenders(self._top_t)) is not None:
            candidates_df = self.spark.createDataFrame(candidates)
            self._publish(
                shortlist,
                score_pairs(
                    self._history.pairs_of(candidates_df, "user_id"), candidates_df
                ),
                load_id,
            )

    def _rank_all(self, load_id: str, pairs_df: DataFrame, users_df: DataFrame) -> None:
        shortlist = Shortlist.of(users_df)
        candidates = shortlist.contenders(self._top_t)
        self._publish(
            shortlist,
            score_pairs(
                pairs_df,
                (
                    users_df
                    if candidates is None
                    else self.spark.createDataFrame(candidates)
                ),
            ),
            load_id,
        )

    def _publish(
        self, shortlist: Shortlist, scores_df: DataFrame, load_id: str
    ) -> None:
        shortlist_df = (
            self.spark.createDataFrame(shortlist.users)
            .drop("lead")
            .withColumn("ceiling", lit(shortlist.ceiling))
        )
        run_concurrently(
            self.spark,
            partial(self._shortlist.replace, shortlist_df.coalesce(1), load_id),
            partial(
                self.result.replace, select_top_scores(scores_df, self._top_t), load_id
            ),
        )


class DailyProductRatings(StreamingAggregateTable):
    """Maintains the deduplicated rating count, mean and maximum per product and UTC day of ``rated_at``.

    A duplicate can arrive arbitrarily late, so deduplication state can never be evicted. It is kept on disk in Spark's
    state store, without a watermark, and each batch looks up only its own ratings.
    """

    DEFAULT_SETTINGS = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        daily_totals = MergedTable(
            spark, f"{folder}/days", lambda df: merge_totals(df, ["day", "product_id"])
        )
        self.result = self.totals = daily_totals

    def read(self) -> DataFrame:
        mean_rating = mean_from_totals().alias("mean_rating")
        max_rating = col("best").alias("max_rating")
        return self.totals.read().select(
            "day", "product_id", "n_ratings", mean_rating, max_rating
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_stream(
            filter_valid_ratings(stream_df, "rated_at"),
            ["rated_at", "product_id", "user_id", "rating"],
        )

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        new_ratings_df = batch_df.filter("is_new").withColumn(
            "day", utc_day("rated_at")
        )
        super()._update(
            to_partial_totals(new_ratings_df, "day").drop("user_id"), load_id
        )
