"""Incremental rating tables that handle updated ratings, duplicates and late-arriving data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from trimeter.functions.numbers import NOISE_TOLERANCE
from trimeter.incremental.loads import IncrementalTable
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.plans.concurrency import run_concurrently
from trimeter.plans.partitions import estimate_size_bytes, can_broadcast
from trimeter.plans.scratch import Materializer, working_tables
from trimeter.plans.sieve import flag_candidates
from trimeter.plans.skew import join_summary
from trimeter.sinks.buckets import BucketedTable, choose_bucket_bits
from trimeter.sinks.tables import MergedTable

LARGE_SHARE = 1 / 8


class CurrentRatings(IncrementalTable):
    """Tracks the current rating for each user and product.

    Deduplicates by latest ``rated_at`` (null is oldest), breaking ties by latest ``arrived_at``, then by highest
    rating. A late-arriving older rating therefore never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.result = MergedTable(spark, folder, self._winners)

    def _update(self, df: DataFrame, load_id: str) -> None:
        ratings = filter_valid_ratings(df).select(
            "user_id", "product_id", "rating", "rated_at", "arrived_at"
        )
        self.result.merge(ratings, load_id)

    @staticmethod
    def _winners(df: DataFrame) -> DataFrame:
        latest_rating = F.max(struct("rated_at", "arrived_at", "rating")).alias(
            "winner"
        )
        deduplicated = df.groupBy("user_id", "product_id").agg(latest_rating)
        return deduplicated.select(
            "user_id",
            "product_id",
            "winner.rating",
            "winner.rated_at",
            "winner.arrived_at",
        )


def to_partial_totals(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each valid rating to a partial aggregate: ``n_ratings`` (count), ``total`` (sum) and ``best`` (max)."""
    total_exprs = "1 AS n_ratings", "rating AS total", "rating AS best"
    return filter_valid_ratings(ratings).selectExpr(
        "user_id", "product_id", *extra_cols, *total_exprs
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates, grouping by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("total").alias("total"),
        F.max("best").alias("best"),
        *extra_aggs,
    )


def mean_from_totals() -> Column:
    """Compute the mean rating from the ``total`` and ``n_ratings`` columns."""
    return col("total") / col("n_ratings")


class RatingHistory:
    """Stores the state needed to score products: per-user totals and the highest rating per user-product pair.

    Storing only each product's maximum is not enough, because it drops when its user rates another product highly.
    Both tables are bucketed by user. If ``by_product`` is set, a second copy of the pairs is bucketed by product.

    Pass each load as ``totals``: the output of ``to_partial_totals``, materialized as Parquet since it is read repeatedly.
    """

    def __init__(self, spark: SparkSession, folder: str, by_product: bool = False):
        self._users = BucketedTable(
            spark, f"{folder}/users", self._add_up_users, "user_id"
        )
        # Duplicate pairs are rare, so compaction saves little and can run infrequently.
        table_names = {"user_id": "pairs"} | (
            {"product_id": "pairs_by_product"} if by_product else {}
        )
        self._pairs = {
            key: BucketedTable(
                spark,
                f"{folder}/{name}",
                self._best_ratings,
                key,
                fan_in=10,
                seldom_repeat=True,
            )
            for key, name in table_names.items()
        }

    def has(self, load_id: str) -> bool:
        return all(
            load_id in table.loads for table in (self._users, *self._pairs.values())
        )

    def dwarfs(self, totals: DataFrame) -> bool:
        """Return whether a full scan of the history would cost more than a fixed multiple of this load."""
        if not self._pairs["user_id"].loads:
            return False
        load_bytes = estimate_size_bytes(totals)
        return load_bytes < LARGE_SHARE * (
            load_bytes + estimate_size_bytes(self._pairs["user_id"].read_unmerged())
        )

    def add(
        self,
        totals: DataFrame,
        load_id: str,
        meanwhile: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Write a load, concurrently calling ``meanwhile`` with all pairs and user totals, including this load's."""
        pairs = totals.select("user_id", "product_id", "best")
        user_totals = totals.withColumn("favourite", xxhash64("product_id")).drop(
            "product_id"
        )
        all_pairs = (
            self._pairs["user_id"].read_including(pairs, load_id) if meanwhile else None
        )

        def merge_users() -> None:
            # Write the user totals first and read them back, so that the load is aggregated only once.
            self._users.merge(user_totals, load_id)
            if meanwhile:
                meanwhile(
                    all_pairs,
                    self._users.read().withColumn("mean_rating", mean_from_totals()),
                )

        pair_merge_tasks = [
            partial(table.merge, pairs, load_id) for table in self._pairs.values()
        ]
        run_concurrently(totals.sparkSession, *pair_merge_tasks, merge_users)

    def pairs_of(self, lookup_keys: DataFrame, key: str) -> DataFrame:
        """Look up all pairs for the users or products in the ``key`` column of ``lookup_keys``.

        Returns ``user_id``, ``product_id`` and ``best``. The result may include duplicate pairs and other keys.
        """
        return self._pairs[key].look_up_unmerged(lookup_keys)

    def users(self, user_ids: DataFrame) -> DataFrame:
        """Look up the totals, ``mean_rating`` and ``favourite`` for ``user_ids``. May also return other users."""
        return self._users.look_up(user_ids).withColumn(
            "mean_rating", mean_from_totals()
        )

    @staticmethod
    def _best_ratings(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "product_id").agg(F.max("best").alias("best"))

    @staticmethod
    def _add_up_users(df: DataFrame) -> DataFrame:
        return merge_totals(
            df, ["user_id"], max_by("favourite", "best").alias("favourite")
        )


def score_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each product's ``max_norm_rating`` and ``holder``, the hashed ID of the user who gave that rating."""
    return (
        _candidate_scores(pairs, users)
        .groupBy("product_id")
        .agg(*_best_score_aggregates())
    )


def _candidate_scores(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute one candidate score per pair, with the same schema as ``score_pairs``."""
    joined = join_summary(
        pairs,
        users.select("user_id", "n_ratings", "mean_rating"),
        ["user_id"],
        "n_ratings",
    )
    return joined.selectExpr(
        "product_id",
        "best - mean_rating AS max_norm_rating",
        "xxhash64(user_id) AS holder",
    )


def _best_score_aggregates() -> list[Column]:
    return [
        expr("max(max_norm_rating) AS max_norm_rating"),
        expr("max_by(holder, max_norm_rating) AS holder"),
    ]


class ProductScores(IncrementalTable):
    """Tracks each product's ``max_norm_rating``; ``changed_in`` is the last load that inserted or changed the score.

    A load only changes the means of the users in it. Their ratings are rescored, which may raise a product's score. A
    score drops only if it came from one of those users and none of them still reaches it; only then are the product's
    other raters looked up. Only the buckets of those users and products are read, and only affected products are written.
    A load that is large relative to the history triggers a full recompute, concurrent with the history write, which gives
    the same scores and still costs a fixed multiple of the load. In both cases the source is scanned once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._history = RatingHistory(spark, f"{folder}/history", by_product=True)
        self.result = BucketedTable(
            spark, f"{folder}/scores", self._latest, "product_id"
        )

    def read(self) -> DataFrame:
        changed_in = element_at(lit(self.result.loads), col("changed_at")).alias(
            "changed_in"
        )
        return self.result.read().select(
            "product_id", "n_ratings", "max_norm_rating", changed_in
        )

    def has_applied(self, load_id: str) -> bool:
        return super().has_applied(load_id) and self._history.has(load_id)

    def _update(self, df: DataFrame, load_id: str) -> None:
        with working_tables(df.sparkSession) as materialize:
            totals = materialize(to_partial_totals(df))
            if load_id in self.result.loads:
                self._history.add(totals, load_id)
            elif self.result.loads and self._history.dwarfs(totals):
                self._history.add(totals, load_id)
                self._rescore_reached(totals, load_id, materialize)
            else:
                self._history.add(
                    totals,
                    load_id,
                    meanwhile=partial(self._rescore_all, totals, load_id, materialize),
                )

    def _rescore_all(
        self,
        totals: DataFrame,
        load_id: str,
        materialize: Materializer,
        pairs: DataFrame,
        users: DataFrame,
    ) -> None:
        user_means = users.select("user_id", "n_ratings", "mean_rating")
        if not can_broadcast(user_means):
            # A shuffle join would otherwise aggregate the means twice: once to join and once to detect hot keys.
            user_means = materialize(user_means)
        previous_scores = self.result.read_unmerged() if self.result.loads else None
        product_ids = totals.select("product_id")
        product_ids = (
            product_ids
            if previous_scores is None
            else product_ids.union(previous_scores.select("product_id"))
        )
        self._merge(
            totals,
            load_id,
            previous_scores,
            _candidate_scores(pairs, user_means),
            choose_bucket_bits(product_ids, distinct=True),
        )

    def _rescore_reached(
        self, totals: DataFrame, load_id: str, materialize: Materializer
    ) -> None:
        user_ids = totals.select("user_id")
        candidates = materialize(
            score_pairs(
                self._history.pairs_of(user_ids, "user_id"),
                self._history.users(user_ids),
            )
        )
        previous_scores = materialize(self.result.look_up(candidates))
        higher_scores = previous_scores.join(
            candidates.toDF("product_id", "offer", "offered_by"), "product_id"
        )
        higher_scores = higher_scores.filter("offer < max_norm_rating").select(
            *candidates.columns
        )
        flagged = materialize(
            flag_candidates(higher_scores, col("holder"), user_ids, "has_fallen")
        )
        stale_products = flagged.filter("has_fallen").select("product_id")
        pairs = materialize(self._history.pairs_of(stale_products, "product_id"))
        rescored = score_pairs(pairs, self._history.users(pairs)).join(
            stale_products, "product_id", "semi"
        )
        unchanged = flagged.filter("NOT has_fallen").drop("has_fallen")
        self._merge(
            totals,
            load_id,
            previous_scores,
            materialize(
                candidates.join(flagged, "product_id", "anti")
                .union(unchanged)
                .union(rescored)
            ),
        )

    def _merge(
        self,
        totals: DataFrame,
        load_id: str,
        previous_scores: DataFrame | None,
        candidates: DataFrame,
        bucket_bits: int | None = None,
    ) -> None:
        """Upsert each product's highest score, using one shuffle. ``candidates`` must cover every product in the load."""
        version = len(self.result.loads) + 1
        combined = candidates.unionByName(
            totals.selectExpr("product_id", "1 AS rated"), allowMissingColumns=True
        )
        previous_or_empty = (
            candidates.limit(0).withColumn("version", lit(0))
            if previous_scores is None
            else previous_scores
        )
        combined = combined.unionByName(
            previous_or_empty.selectExpr(
                "product_id", "max_norm_rating AS was", "version"
            ),
            True,
        )
        is_unchanged = (
            f"abs(max(max_norm_rating) - max_by(was, version)) <= {NOISE_TOLERANCE}"
        )
        updates = combined.groupBy("product_id").agg(
            count("rated").alias("n_ratings"),
            *_best_score_aggregates(),
            expr(f"if({is_unchanged}, NULL, {version}) AS changed_at"),
        )
        self.result.merge(
            updates.filter("holder IS NOT NULL").withColumn("version", lit(version)),
            load_id,
            depth=bucket_bits,
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            F.sum("n_ratings").alias("n_ratings"),
            *(
                max_by(name, "version").alias(name)
                for name in ("max_norm_rating", "holder")
            ),
            *(F.max(name).alias(name) for name in ("changed_at", "version")),
        )
