"""Sessionize each user's ratings. A session ends after more than ``gap`` of inactivity.

Distinct product counts are not additive when two sessions merge, so the intermediate representation is a visit: one
row per session and product, with the session's ``started_at`` and ``ended_at``, and the product's ``n_ratings`` and
their ``total``. Each rating starts out as a visit in its own session.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trimeter.functions.dates import Duration
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.plans.intervals import with_merged_spans, with_merged_spans_by_key
from trimeter.plans.partitions import estimate_size_bytes
from trimeter.plans.scratch import Materializer
from trimeter.plans.skew import split_by_key_skew

SESSION_GAP = timedelta(minutes=30)

SESSION_KEYS = ["user_id", "started_at", "ended_at"]


def sessionize_ratings(ratings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session: first and last ``rated_at``, rating count, distinct product count and mean rating."""
    visits = merge_visits(ratings_to_visits(ratings), gap).withColumn(
        "n_products", lit(1)
    )
    return summarize_sessions(sum_rating_totals(visits, SESSION_KEYS, "n_products"))


def ratings_to_visits(ratings: DataFrame) -> DataFrame:
    session_bounds = "rated_at AS started_at", "rated_at AS ended_at"
    valid_df = filter_valid_ratings(ratings, "rated_at")
    return valid_df.selectExpr(
        "user_id",
        *session_bounds,
        "product_id",
        "1L AS n_ratings",
        "double(rating) AS total"
    )


def merge_visits(
    visits: DataFrame,
    gap: Duration,
    key_counts: DataFrame | None = None,
    n_visits: int | None = None,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Merge each user's sessions that are at most ``gap`` apart and return the re-aggregated visits.

    ``key_counts`` and ``n_visits`` are passed to ``split_by_key_skew``. With a ``materializer``, the visits of hot
    users are filtered only once, and their sessions are computed only once.
    """
    regular_df, hot_df = split_by_key_skew(visits, ["user_id"], key_counts, n_visits)
    # Without hot users, the optimizer knows that this branch is empty and prunes it.
    materializer = materializer if estimate_size_bytes(hot_df) else None
    hot_df = materializer(hot_df) if materializer else hot_df
    span_args = ["user_id"], "started_at", "ended_at", gap
    return _aggregate_by_span(with_merged_spans_by_key(regular_df, *span_args)).union(
        _aggregate_by_span(with_merged_spans(hot_df, *span_args, materializer))
    )


def _aggregate_by_span(spans_df: DataFrame) -> DataFrame:
    merged_df = spans_df.withColumns(
        {"started_at": col("span_start"), "ended_at": col("span_end")}
    )
    return sum_rating_totals(merged_df, [*SESSION_KEYS, "product_id"])


def sum_rating_totals(df: DataFrame, keys: list[str], *extra_cols: str) -> DataFrame:
    """Sum ``n_ratings``, ``total`` and ``extra_cols`` by ``keys``, dropping groups whose ``n_ratings`` nets to zero."""
    sums = (F.sum(name).alias(name) for name in ("n_ratings", "total", *extra_cols))
    return df.groupBy(*keys).agg(*sums).filter("n_ratings != 0")


def summarize_sessions(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *SESSION_KEYS, "n_ratings", "n_products", "total / n_ratings AS mean_rating"
    )
