"""What-if analysis of product scores when some raters, such as suspicious accounts, are excluded.

Excluding a rater does not affect any other user's mean. The normalized ratings are therefore indexed once, bucketed by
user and by product, and each query reads only the buckets of the excluded raters and of the products they rated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from trimeter.arguments import require_path
from trimeter.functions.numbers import NOISE_TOLERANCE
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.ratings.normalize import normalize_ratings
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join
from trimeter.sinks.buckets import lookup_bucketed_table, save_bucketed_table
from trimeter.sinks.tables import save_table
from trimeter.sources.tables import SCHEMAS

REPORT_TEMPLATE = (
    "Withdrawn ratings = {n_ratings}",
    "Products that they were for = {n_products}",
    "Products whose score falls = {n_fallen}",
    "Products left without a rating = {n_unrated}",
)


def index_ratings(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Index ``table`` as two bucketed tables: normalized ratings in ``by_product``, user-product pairs in ``by_user``.

    The two tables are overwritten sequentially rather than atomically, so rerun the job if it is interrupted.
    """
    require_path(table=table, output=output)
    normalized = normalize_ratings(spark.read.schema(SCHEMAS["ratings"]).parquet(table))
    by_product = save_bucketed_table(normalized, f"{output}/by_product", "product_id")
    save_bucketed_table(
        by_product.select("user_id", "product_id"), f"{output}/by_user", "user_id"
    )
    return by_product


def scores_without_raters(index: str, raters: DataFrame) -> DataFrame:
    """Score each product rated by a ``user_id`` in ``raters``, using the index written by ``index_ratings``.

    Returns ``n_ratings``, ``max_norm_rating``, ``n_withdrawn`` and ``max_without``, the score from the remaining
    raters (null if there are none). Null, unknown and duplicate user IDs have no effect.
    """
    user_ids = materialize(raters.select("user_id").distinct(), "withdrawn-raters")
    product_ids = materialize(
        lookup_bucketed_table(f"{index}/by_user", user_ids)
        .select("product_id")
        .distinct(),
        "their-products",
    )
    product_ratings = lookup_bucketed_table(f"{index}/by_product", product_ids)
    flagged = skew_aware_join(
        product_ratings,
        user_ids.withColumn("withdrawn", lit(True)),
        ["user_id"],
        "left",
    )
    return flagged.groupBy("product_id").agg(
        count("*").alias("n_ratings"),
        F.max("norm_rating").alias("max_norm_rating"),
        count("withdrawn").alias("n_withdrawn"),
        F.max(when(isnull("withdrawn"), col("norm_rating"))).alias("max_without"),
    )


def run_withdrawal_job(
    spark: SparkSession, index: str, users: Sequence[str], output: str
) -> Outcome:
    """Write ``scores`` for the products rated by ``users``, with and without their ratings. The index is not modified."""
    require_path(index=index, output=output)
    raters = spark.range(1).select(
        explode(lit(list(users)).cast("array<string>")).alias("user_id")
    )
    scores = save_table(scores_without_raters(index, raters), f"{output}/scores")
    metrics = scores.agg(
        zeroifnull(F.sum("n_withdrawn")).alias("n_ratings"),
        count("*").alias("n_products"),
        count_if(col("max_norm_rating") - col("max_without") > NOISE_TOLERANCE).alias(
            "n_fallen"
        ),
        count_if(isnull("max_without")).alias("n_unrated"),
    )
    return write_report(scores, render_report(REPORT_TEMPLATE, metrics), output)
