"""An additive model of ratings as a user bias plus a product effect, fitted by alternating means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from trimeter.arguments import require_positive
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.plans.partitions import fixed_partitions_for
from trimeter.plans.scratch import cached, checkpoint
from trimeter.plans.skew import (
    SALT_COLUMN,
    replicate_for_salts,
    add_salt,
    find_hot_keys,
    salt_bucket_count,
)


def estimate_product_effects(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each product's ``first_effect``, relative to raw user means, and its ``effect`` after all iterations.

    Raw means make a user who rates only good products look lenient. To correct for this, effects start at 0, and
    each iteration sets a user's bias to the mean of their ratings minus the effects, and then a product's
    effect to the mean of its ratings minus the updated biases.

    The ratings are partitioned once by user and once by product; after that only biases and effects are shuffled.
    """
    require_positive(iterations=iterations)
    valid_ratings = filter_valid_ratings(ratings).select(
        "user_id", "product_id", "rating"
    )
    user_biases = checkpoint(
        _mean_residuals(valid_ratings.withColumn("offset", lit(0.0)), "user_id")
    )
    with cached(
        _partition_by_salted_key(valid_ratings, user_biases, "user_id")
    ) as by_user:
        first_effects = effects = checkpoint(
            _mean_residuals(
                _join_offsets(by_user, user_biases, "user_id"), "product_id"
            )
        )
        with cached(
            _partition_by_salted_key(valid_ratings, first_effects, "product_id")
        ) as by_product:
            for _ in range(iterations - 1):
                user_biases = _mean_residuals(
                    _join_offsets(by_product, effects, "product_id"), "user_id"
                )
                effects = checkpoint(
                    _mean_residuals(
                        _join_offsets(by_user, user_biases, "user_id"), "product_id"
                    )
                )
    final_effects = effects.select("product_id", col("offset").alias("effect"))
    return first_effects.withColumnRenamed("offset", "first_effect").join(
        final_effects, "product_id"
    )


def _mean_residuals(ratings: DataFrame, key: str) -> DataFrame:
    """Average ``rating - offset`` per ``key`` to get new user biases from product effects, or vice versa."""
    return ratings.groupBy(key).agg(
        count("*").alias("n_ratings"), expr("avg(rating - offset) AS offset")
    )


def _partition_by_salted_key(
    ratings: DataFrame, offsets: DataFrame, key: str
) -> DataFrame:
    salted = add_salt(ratings, find_hot_keys(offsets, [key], "n_ratings"), [key])
    return salted.repartition(
        fixed_partitions_for(ratings), key, SALT_COLUMN
    ).sortWithinPartitions(key, SALT_COLUMN)


def _join_offsets(partitioned: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    replicated = replicate_for_salts(
        offsets, salt_bucket_count(offsets.sparkSession, "n_ratings")
    )
    return partitioned.join(replicated.hint("merge"), [key, SALT_COLUMN])
