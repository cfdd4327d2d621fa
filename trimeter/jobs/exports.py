"""Jobs that export a table bucketed by key and run point lookups on it with bucket pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, explode, lit

from trimeter.arguments import require_path, require_positive
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.operators.ratings.ranking import top_products_explained
from trimeter.sinks.buckets import lookup_bucketed_table, save_bucketed_table
from trimeter.sinks.tables import save_table
from trimeter.sources.tables import SCHEMAS

RATER_REPORT_TEMPLATE = (
    "Raters behind the top products = {n_users}",
    "Their ratings = {n_ratings}",
)


def export_buckets(spark: SparkSession, table: str, key: str, output: str) -> DataFrame:
    """Write a Parquet ``table`` as ``buckets``, bucketed by the ``key`` column for later lookups."""
    require_path(table=table, output=output)
    return save_bucketed_table(spark.read.parquet(table), f"{output}/buckets", key)


def look_up_keys(
    spark: SparkSession, table: str, values: Sequence[str], output: str
) -> DataFrame:
    """Look up the keys in ``values`` in an exported ``table``, reading only their buckets, and write them as ``rows``."""
    require_path(table=table, output=output)
    lookup_keys = spark.range(1).select(explode(lit(list(values))))
    return save_table(lookup_bucketed_table(table, lookup_keys), f"{output}/rows")


def run_rater_audit_job(
    spark: SparkSession, table: str, top_t: int, output: str
) -> Outcome:
    """List all ratings by the users who determine the scores of the ``top_t`` products in the ratings ``table``.

    A product's score comes from a single rating, normalized against that user's other ratings. Each listed rating
    includes its ``norm_rating`` and the ``best_rank`` among the products whose score its user determines. Writes these
    to ``output`` as ``histories``, the ranking as ``top``, and all valid ratings as ``buckets`` for further user lookups.
    """
    require_path(table=table, output=output)
    require_positive(top_t=top_t)
    valid_ratings = filter_valid_ratings(
        spark.read.schema(SCHEMAS["ratings"]).parquet(table)
    )
    ratings = save_bucketed_table(
        valid_ratings.select("user_id", "product_id", "rated_at", "rating"),
        f"{output}/buckets",
        "user_id",
    )
    top_products = save_table(top_products_explained(ratings, top_t), f"{output}/top")
    raters = top_products.groupBy("user_id").agg(
        F.min("rank").alias("best_rank"), F.min("user_mean").alias("user_mean")
    )
    # Safe to broadcast: raters has at most top_t rows.
    rater_ratings = lookup_bucketed_table(
        f"{output}/buckets", top_products.select("user_id")
    ).join(broadcast(raters), "user_id")
    normalized = rater_ratings.selectExpr(
        *ratings.columns, "rating - user_mean AS norm_rating", "best_rank"
    )
    histories = save_table(normalized, f"{output}/histories")
    metrics = histories.agg(
        count_distinct("user_id").alias("n_users"), count("*").alias("n_ratings")
    )
    return write_report(
        histories, render_report(RATER_REPORT_TEMPLATE, metrics), output
    )
