"""Agreement between each user and the other raters of the same products, for detecting erratic or contrarian raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, least, sqrt, var_pop, when

from trimeter.functions.numbers import NOISE_TOLERANCE
from trimeter.operators.ratings.similarity import taste_entries
from trimeter.plans.skew import join_summary


def compute_rater_agreement(ratings: DataFrame) -> DataFrame:
    """Compute each user's ``rms_gap`` and ``agreement`` over the ``n_compared`` products that others also rated.

    ``opinion`` is a user's mean rating of a product minus their overall mean. ``consensus`` is the leave-one-out mean
    opinion of the product's other raters, derived from the product total. ``rms_gap`` is the root mean square of their
    difference, and ``agreement`` is their Pearson correlation, or null if either has near-zero variance.
    """
    entries = taste_entries(ratings)
    product_totals = entries.groupBy("product_id").agg(
        count("*").alias("n_raters"), F.sum("value").alias("total")
    )
    with_consensus = join_summary(
        entries, product_totals, ["product_id"], "n_raters"
    ).selectExpr(
        "user_id",
        "if(n_raters > 1, value, NULL) AS opinion",
        "try_divide(total - value, n_raters - 1) AS consensus",
    )
    opinion_variance = var_pop("opinion")
    consensus_variance = var_pop("consensus")
    correlation = covar_pop("opinion", "consensus") / sqrt(
        opinion_variance * consensus_variance
    )
    return with_consensus.groupBy("user_id").agg(
        count("consensus").alias("n_compared"),
        sqrt(avg((col("opinion") - col("consensus")) ** 2)).alias("rms_gap"),
        when(
            least(opinion_variance, consensus_variance) >= NOISE_TOLERANCE, correlation
        ).alias("agreement"),
    )
