"""Queries on the tables ``ratings`` and ``rating_lines``."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from trimeter.incremental.loads import apply_monthly_loads
from trimeter.incremental.ratings import CurrentRatings, ProductScores
from trimeter.jobs.audits import run_burst_job
from trimeter.jobs.exports import run_rater_audit_job
from trimeter.jobs.ingest import check_ratings, load_ratings
from trimeter.jobs.models import run_prediction_job
from trimeter.jobs.top_products import run_top_products_job
from trimeter.jobs.withdrawals import index_ratings, scores_without_raters
from trimeter.operators.ratings import (
    agreement,
    anomalies,
    effects,
    normalize,
    ranking,
    recommend,
    sessions,
    similarity,
)
from trimeter.operators.ratings.bursts import BurstRule
from trimeter.plans import partitions
from trimeter.queries.inputs import NUM_PARTITIONS, resolve_output_dir, replay_as_stream
from trimeter.settings import SHUFFLE_PARTITIONS
from trimeter.sources.tables import load_table, table_path
from trimeter.streaming.ratings import (
    DailyProductRatings,
    StreamingTopProducts,
    RatingIngestion,
)
from trimeter.streaming.sessions import StreamingRaterSessions

TOP_T = 10
HOLDOUT_START = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def top_products_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw rating lines and report the top ten products by maximum normalized rating."""
    input_path = table_path(data_dir, "rating_lines")
    return run_top_products_job(
        spark, NUM_PARTITIONS, TOP_T, input_path, resolve_output_dir(spark, output)
    ).result


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw rating lines into a typed table."""
    return load_ratings(
        spark, table_path(data_dir, "rating_lines"), resolve_output_dir(spark, output)
    )


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every rating line that yields no ratings, along with the rejection reason."""
    return check_ratings(
        spark, table_path(data_dir, "rating_lines"), resolve_output_dir(spark, output)
    )


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the raw rating lines evenly across the session's shuffle partitions."""
    lines_df = load_table(spark, data_dir, "rating_lines").select("line_id", "line")
    return partitions.spread(lines_df, SHUFFLE_PARTITIONS.of(spark))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating."""
    return normalize.user_mean_rating(_load_ratings(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the user's mean rating."""
    return normalize.normalize_ratings(_load_ratings(spark, data_dir))


def normalize_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the user's running mean as of the rating's timestamp."""
    return normalize.normalize_ratings_as_of(_load_ratings(spark, data_dir))


def max_normalized_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's maximum normalized rating."""
    return normalize.max_normalized_rating(_load_ratings(spark, data_dir))


def product_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and normalized rating statistics for each product."""
    return normalize.product_rating_profile(_load_ratings(spark, data_dir))


def approx_norm_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of each product's normalized ratings."""
    return normalize.approx_norm_rating_quantiles(_load_ratings(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by maximum normalized rating."""
    return ranking.top_products(_load_ratings(spark, data_dir), TOP_T)


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top ten products as report lines."""
    return ranking.top_products_report(_load_ratings(spark, data_dir), TOP_T)


def top_products_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products with the rating and rater that determined each score."""
    return ranking.top_products_explained(_load_ratings(spark, data_dir), TOP_T)


def top_rater_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ratings bucketed by user, then look up the histories of the raters who set the top ten scores."""
    return run_rater_audit_job(
        spark, table_path(data_dir, "ratings"), TOP_T, resolve_output_dir(spark, output)
    ).result


def scores_without_top_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a bucketed index, then exclude the raters who set the top ten scores and rescore the products they rated."""
    index_path = resolve_output_dir(spark, output)
    index_ratings(spark, table_path(data_dir, "ratings"), index_path)
    return scores_without_raters(
        index_path,
        ranking.top_products_explained(_load_ratings(spark, data_dir), TOP_T),
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each month, using only that month's ratings."""
    return ranking.top_products_by_month(_load_ratings(spark, data_dir), TOP_T)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by maximum normalized rating."""
    return ranking.rank_all_products(_load_ratings(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten most similar products, requiring at least five raters in common."""
    return similarity.find_similar_products(
        _load_ratings(spark, data_dir), neighbours=10, min_common=5
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's agreement with the other raters of the same products."""
    return agreement.compute_rater_agreement(_load_ratings(spark, data_dir))


def rating_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's anomaly score against the product's trailing 30-day baseline."""
    return anomalies.score_rating_anomalies(_load_ratings(spark, data_dir))


def rating_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: timedelta = BurstRule.window,
    min_ratings: int = BurstRule.min_ratings,
    rate_multiple: float = BurstRule.rate_multiple,
) -> DataFrame:
    """Detect periods of unusually high rating volume for each product and flag the ratings in them."""
    input_path = table_path(data_dir, "ratings")
    return run_burst_job(
        spark,
        input_path,
        resolve_output_dir(spark, output),
        window,
        min_ratings,
        rate_multiple,
    ).result


def rater_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute inactivity gap."""
    return sessions.sessionize_ratings(_load_ratings(spark, data_dir))


def product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product effects after one and ten iterations of alternating user and product updates."""
    return effects.estimate_product_effects(
        _load_ratings(spark, data_dir), iterations=10
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on ratings before June 2025, predict the remaining holdout set, and report the error."""
    return run_prediction_job(
        _load_ratings(spark, data_dir), HOLDOUT_START, resolve_output_dir(spark, output)
    ).result


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each user has not yet rated."""
    return recommend.recommend_products(_load_ratings(spark, data_dir), per_user=10)


def upsert_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and product in monthly batches."""
    table = CurrentRatings(spark, resolve_output_dir(spark, output))
    return apply_monthly_loads(table, _load_ratings(spark, data_dir), "arrived_at")


def refresh_product_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh product scores in monthly batches, tracking the month in which each score last changed."""
    table = ProductScores(spark, resolve_output_dir(spark, output))
    scores_df = apply_monthly_loads(table, _load_ratings(spark, data_dir), "arrived_at")
    return scores_df.withColumn("changed_in", to_date("changed_in"))


def stream_rating_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse a stream of rating lines into a typed table, quarantining invalid lines and updating each user's mean."""
    return replay_as_stream(
        RatingIngestion(spark, resolve_output_dir(spark, output)),
        data_dir,
        "rating_lines",
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top ten products from a stream of ratings."""
    return replay_as_stream(
        StreamingTopProducts(spark, resolve_output_dir(spark, output), TOP_T),
        data_dir,
        "ratings",
    )


def stream_daily_product_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily aggregates per product from a rating stream with duplicate and late-arriving rows."""
    return replay_as_stream(
        DailyProductRatings(spark, resolve_output_dir(spark, output)),
        data_dir,
        "ratings",
    )


def stream_rater_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize a stream of ratings by user, updating past sessions when late ratings arrive."""
    return replay_as_stream(
        StreamingRaterSessions(spark, resolve_output_dir(spark, output)),
        data_dir,
        "ratings",
    )
