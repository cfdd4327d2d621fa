"""Filter out documents whose text statistics are outliers for their language and source. Runs no Python on executors.

Two fixed rules are applied first. Documents that pass are scored against a minimum covariance determinant (MCD)
estimate for their group, which is robust to outliers in up to half of the group. A code source can therefore be
symbol-heavy and a language can have long words, while the same values are flagged in other groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from trimeter.functions.binding import evaluate_struct_once, let
from trimeter.llm.corpus import join_decisions, row_key, sanitize_text
from trimeter.llm.robust_covariance import chi_square_quantile, add_robust_distances
from trimeter.llm.text_statistics import text_statistics
from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.scratch import materialize

GROUP_COLUMNS = ("lang", "source")
OUTLIER_QUANTILE = 0.9999

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature, transformed to be approximately normal, to a lower bound on its spread. Proportions use the arcsine
# square root transform. Most texts have no symbols or repeats, so the spread of those features is often at this floor.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_words))": 0.04,
    "asin(sqrt(n_repeat_words / n_words))": 0.10,
}

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def evaluate_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``kept`` and the robust ``distance`` for every row.

    ``base_failed`` is true if a text has fewer than ten words (including null or empty texts) or more than 20% of its
    words are in repeated windows. Such rows have a null distance and are excluded from their group's estimate. Other
    rows are kept unless their squared distance exceeds the chi-square ``quantile``. Null is a regular grouping value in
    the ``by`` columns. Duplicate rows each count and get the same result, as do ties. Groups of one or two rows have no
    outliers. Other columns are ignored.
    """
    decisions = _compute_decisions(docs, by, quantile)
    return decisions.select(
        "key.doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "n_capitals", "distance"
    )


def drop_outliers(
    docs: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` marks as kept, preserving all columns."""
    rejected = materialize(
        _compute_decisions(docs, by, quantile)
        .filter("NOT kept")
        .groupBy("key")
        .count(),
        "outliers",
    )
    return join_decisions(docs, rejected, *by).filter("count IS NULL").select("row.*")


def fails_base_rules(text: Column | str = "text") -> Column:
    """Compute ``base_failed`` as in ``evaluate_quality_rules`` for any text, such as one shortened by a later step."""
    return let(
        text_statistics(sanitize_text(text)),
        lambda stats: _fails_base_thresholds(stats["n_words"], stats["n_repeat_words"]),
    )


def _fails_base_thresholds(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_decisions(
    docs: DataFrame, by: Sequence[str], quantile: float
) -> DataFrame:
    if not 0.5 < quantile < 1:
        raise ValueError(f"quantile must be between 0.5 and 1, got {quantile!r}")
    group_key = to_json(struct(*by)) if by else lit("")
    texts = repartition_small_input(
        docs.select(
            row_key(*by).alias("key"),
            group_key.alias("cohort"),
            sanitize_text().alias("text"),
        ),
        "key",
    )
    stats = materialize(
        texts.select(
            "key", "cohort", evaluate_struct_once(text_statistics(col("text")))
        ),
        "text-statistics",
    )
    base_failed = _fails_base_thresholds(col("n_words"), col("n_repeat_words"))
    stats = stats.withColumn("base_failed", base_failed)
    features = stats.filter(~base_failed).withColumns(
        {f"x{i}": expr(feature) for i, feature in enumerate(FEATURES)}
    )
    scored = add_robust_distances(features, list(FEATURES.values())).select(
        *stats.columns, "distance"
    )
    is_inlier = col("distance") ** 2 <= chi_square_quantile(quantile, len(FEATURES))
    return scored.unionByName(
        stats.filter(base_failed), allowMissingColumns=True
    ).withColumn("kept", ~base_failed & is_inlier)
