"""User means, mean-centred (normalized) ratings, and per-product statistics of those ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
)

from trimeter.functions.conditions import all_not_null
from trimeter.functions.numbers import NOISE_TOLERANCE, QUANTILE_ACCURACY, is_finite
from trimeter.plans.running import with_running_totals
from trimeter.plans.skew import join_summary


def filter_valid_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a finite rating and no nulls in ``product_id``, ``user_id`` or ``required_cols``."""
    return ratings.filter(
        all_not_null("product_id", "user_id", *required_cols) & is_finite("rating")
    )


def mean_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_ratings`` and ``mean_rating``."""
    return [count("*").alias("n_ratings"), avg("rating").alias("mean_rating")]


def user_mean_rating(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each user's ``n_ratings`` and ``mean_rating`` within each ``by`` group."""
    return (
        filter_valid_ratings(ratings, *by)
        .groupBy(*by, "user_id")
        .agg(*mean_aggregates())
    )


def with_user_means(
    ratings: DataFrame, user_means: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ratings to ``user_means`` and add ``norm_rating``, the rating minus the user's mean.

    A window partitioned by user would be simpler, but would send all ratings of a hot key, such as a shared account,
    to one task.
    """
    valid_ratings = filter_valid_ratings(ratings, *by).select(
        *by, "product_id", "user_id", "rating"
    )
    joined = join_summary(valid_ratings, user_means, [*by, "user_id"], "n_ratings")
    return joined.withColumn("norm_rating", col("rating") - col("mean_rating"))


def normalize_ratings(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per rating with ``norm_rating``, the rating minus the user's mean rating."""
    normalized = with_user_means(ratings, user_mean_rating(ratings, by), by)
    return normalized.select(*by, "product_id", "user_id", "rating", "norm_rating")


def normalize_timed_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``norm_rating`` to valid ratings with a ``rated_at``, keeping all columns. Means use only those rows."""
    timed_ratings = filter_valid_ratings(ratings, "rated_at")
    joined = join_summary(
        timed_ratings, user_mean_rating(timed_ratings), ["user_id"], "n_ratings"
    )
    return joined.select(
        *timed_ratings.columns,
        (col("rating") - col("mean_rating")).alias("norm_rating"),
    )


def normalize_ratings_as_of(ratings: DataFrame) -> DataFrame:
    """Normalize by the running mean of the user's ``n_so_far`` ratings up to ``rated_at``, for point-in-time results."""
    timed_ratings = filter_valid_ratings(ratings, "rated_at").select(
        "product_id", "user_id", "rated_at", "rating"
    )
    return with_running_totals(timed_ratings, "user_id", "rated_at", "rating").select(
        *timed_ratings.columns,
        col("running_count").alias("n_so_far"),
        (col("rating") - col("running_sum") / col("running_count")).alias(
            "norm_rating"
        ),
    )


def max_normalized_rating(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each product's score, ``max_norm_rating``: the maximum of its normalized ratings."""
    per_product = normalize_ratings(ratings, by).groupBy(*by, "product_id")
    return per_product.agg(F.max("norm_rating").alias("max_norm_rating"))


def product_rating_profile(ratings: DataFrame) -> DataFrame:
    """Compute raw and normalized statistics per product, which show whether a high score is typical or an outlier."""
    per_product = normalize_ratings(ratings).groupBy("product_id")
    return per_product.agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        avg("norm_rating").alias("mean_norm_rating"),
        F.min("norm_rating").alias("min_norm_rating"),
        F.max("norm_rating").alias("max_norm_rating"),
        count_if(col("norm_rating") > NOISE_TOLERANCE).alias("n_above_mean"),
    )


def approx_norm_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Approximate the ``p50`` and ``p90`` of each product's normalized ratings using mergeable sketches."""
    quantiles = percentile_approx("norm_rating", [0.5, 0.9], QUANTILE_ACCURACY)
    per_product = normalize_ratings(ratings).groupBy("product_id")
    return per_product.agg(
        count("*").alias("n_ratings"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
    )
