"""Anomaly scores for ratings, relative to each product's recent rating history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt, when

from trimeter.operators.ratings.normalize import normalize_timed_ratings
from trimeter.plans.frames import RangeFrame, add_frame_moments
from trimeter.plans.scratch import materialize

HISTORY_WINDOW = timedelta(days=30)

# Below this standard deviation, a z-score is not meaningful.
MIN_DEVIATION = 0.001


def score_rating_anomalies(
    ratings: DataFrame, history: timedelta = HISTORY_WINDOW
) -> DataFrame:
    """Score each timestamped rating against its product's ``n_history`` strictly earlier ratings within ``history``.

    ``level`` is their mean ``norm_rating``, and ``anomaly`` is this rating's z-score relative to them. Both are null
    if there is no history, and ``anomaly`` is also null if the standard deviation is below ``MIN_DEVIATION``.
    """
    normalized = normalize_timed_ratings(
        ratings.select("product_id", "user_id", "rated_at", "rating")
    )
    timed_ratings = materialize(normalized, "timed-ratings")
    trailing_frame = RangeFrame(history, with_ties=False)
    rolling_mean = col("frame_mean")
    rolling_stddev = sqrt("frame_variance")
    return add_frame_moments(
        timed_ratings, ["product_id"], "rated_at", trailing_frame, "norm_rating"
    ).select(
        *timed_ratings.columns,
        col("frame_count").alias("n_history"),
        rolling_mean.alias("level"),
        when(
            rolling_stddev >= MIN_DEVIATION,
            (col("norm_rating") - rolling_mean) / rolling_stddev,
        ).alias("anomaly"),
    )
