"""Rankings of products by their maximum normalized rating.

All rankings sort by the score rounded to six decimal places, descending, and break ties by ``product_id``.
"""

import math
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    format_string,
    max_by,
    xxhash64,
)

from trimeter.arguments import require_positive
from trimeter.functions.dates import utc_month
from trimeter.functions.numbers import (
    RANKING_DECIMALS,
    round_for_ranking,
    short_decimal,
)
from trimeter.operators.ratings.normalize import (
    max_normalized_rating,
    mean_aggregates,
    filter_valid_ratings,
    with_user_means,
)
from trimeter.plans.ranking import with_global_rank, top_n_per_group, top_n
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import outer_join_summaries

SHORTLISTED_USERS = 2000

# Scores further apart than this cannot be rounded to the same value.
TIE_MARGIN = 2 * 10.0**-RANKING_DECIMALS


def ranking_order() -> list[Column]:
    """Return the sort order shared by the rankings in this module."""
    return [round_for_ranking("max_norm_rating").desc(), asc("product_id")]


def select_top_scores(scores: DataFrame, top_t: int) -> DataFrame:
    """Return ``rank``, ``product_id`` and ``max_norm_rating`` for the ``top_t`` highest-scoring rows."""
    require_positive(top_t=top_t)
    return top_n(scores, ranking_order(), top_t).select(
        "rank", "product_id", "max_norm_rating"
    )


class Shortlist(NamedTuple):
    """The ``users`` with the highest ``lead`` (``best - mean_rating``), and an upper bound, ``ceiling``, for the rest.

    Each row has ``n_ratings``, ``mean_rating``, the user's maximum rating ``best``, and ``favourite``, a hash of the
    product that received it. ``lead`` is an upper bound on the user's normalized ratings and a lower bound on that
    product's score.
    """

    users: pa.Table
    ceiling: float

    @classmethod
    def of(cls, users: DataFrame, ceiling: float = -math.inf) -> "Shortlist":
        """Build a shortlist from all users, or from a subset and a ``ceiling`` on the lead of the rest."""
        sorted_users = users.withColumn(
            "lead", col("best") - col("mean_rating")
        ).orderBy(desc("lead"))
        top_users = sorted_users.limit(SHORTLISTED_USERS).toArrow()
        is_full = top_users.num_rows == SHORTLISTED_USERS
        return cls(
            top_users,
            max(ceiling, pc.min(top_users["lead"]).as_py()) if is_full else ceiling,
        )

    def contenders(self, top_t: int) -> pa.Table | None:
        """Return all users who can put a product in the ``top_t``, or None if the shortlist may be missing some.

        The ``lead`` of the ``top_t``-th distinct ``favourite`` is a lower bound on the scores in the top list.
        """
        leads = (
            self.users.group_by("favourite")
            .aggregate([("lead", "max")])["lead_max"]
            .sort("descending")
            .to_pylist()
        )
        if len(leads) < top_t or self.ceiling >= leads[top_t - 1] - TIE_MARGIN:
            return None
        return self.users.filter(
            pc.greater_equal(self.users["lead"], leads[top_t - 1] - TIE_MARGIN)
        )


def top_products(ratings: DataFrame, top_t: int) -> DataFrame:
    """Return the ``top_t`` products by maximum normalized rating.

    One scan finds the few candidate users who can affect the result and a second reads their ratings, which avoids
    shuffling the ratings.
    """
    return _top_products_for_users(
        ratings, _find_candidate_users(ratings, top_t), top_t
    )


def top_products_report(ratings: DataFrame, top_t: int) -> DataFrame:
    """``top_products`` with each row as a ``line`` such as ``Product B07 maxNormRating 2.6666667``."""
    line = format_string(
        "Product %s maxNormRating %s",
        "product_id",
        short_decimal(col("max_norm_rating")),
    )
    return top_products(ratings, top_t).withColumn("line", line)


def top_products_by_month(ratings: DataFrame, top_t: int) -> DataFrame:
    """Rank the top products for each UTC month of ``rated_at``, with user means computed within that month."""
    require_positive(top_t=top_t)
    scores = max_normalized_rating(
        ratings.withColumn("month", utc_month("rated_at")), by=["month"]
    )
    ranked = top_n_per_group(scores, ["month"], ranking_order(), top_t)
    return ranked.select("month", "rank", "product_id", "max_norm_rating")


def top_products_explained(ratings: DataFrame, top_t: int) -> DataFrame:
    """Return the top products with the rating that determines each score, and that user's mean and rating count.

    Ties between ratings are broken by lowest ``user_id`` and then by highest rating.
    """
    users = _find_candidate_users(ratings, top_t)
    top_scores = checkpoint(_top_products_for_users(ratings, users, top_t))
    # Broadcast at most top_t rows to filter the ratings down to the top products early.
    top_product_ratings = filter_valid_ratings(ratings).join(
        broadcast(top_scores.select("product_id")), "product_id"
    )
    counts = top_product_ratings.groupBy("product_id").agg(
        count("*").alias("product_ratings")
    )
    sort_order = [round_for_ranking("norm_rating").desc(), "user_id", desc("rating")]
    best_ratings = top_n_per_group(
        with_user_means(top_product_ratings, users), ["product_id"], sort_order, 1
    ).drop("rank")
    return outer_join_summaries(
        top_scores, counts, best_ratings, keys=["product_id"]
    ).select(
        "rank",
        "product_id",
        "max_norm_rating",
        "product_ratings",
        "user_id",
        "rating",
        col("mean_rating").alias("user_mean"),
        col("n_ratings").alias("user_ratings"),
    )


def rank_all_products(ratings: DataFrame) -> DataFrame:
    """Compute every product's global ``rank``, and a ``shared_rank`` that is equal for tied products."""
    return with_global_rank(
        max_normalized_rating(ratings),
        round_for_ranking("max_norm_rating"),
        "product_id",
    )


def _find_candidate_users(ratings: DataFrame, top_t: int) -> DataFrame:
    require_positive(top_t=top_t)
    top_product_hash = max_by(xxhash64("product_id"), "rating").alias("favourite")
    per_user = filter_valid_ratings(ratings).groupBy("user_id")
    user_stats = per_user.agg(
        *mean_aggregates(), F.max("rating").alias("best"), top_product_hash
    )
    candidates = Shortlist.of(user_stats).contenders(top_t)
    return (
        user_stats
        if candidates is None
        else ratings.sparkSession.createDataFrame(candidates)
    )


def _top_products_for_users(
    ratings: DataFrame, users: DataFrame, top_t: int
) -> DataFrame:
    per_product = with_user_means(ratings, users).groupBy("product_id")
    return select_top_scores(
        per_product.agg(F.max("norm_rating").alias("max_norm_rating")), top_t
    )
