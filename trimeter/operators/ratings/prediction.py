"""Rating prediction, evaluated on a time-based train/test split."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
    zeroifnull,
)

from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join, join_summary


@dataclass(frozen=True)
class RatingModel:
    """rating = global mean + user bias (``level``) + product ``effect``, clamped to the training rating range."""

    mean: float | None
    lowest: float | None
    highest: float | None
    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the model's ``prediction`` and a ``baseline``, the user's training mean, to (user, product) rows.

        An unseen user or product is treated as average. Both columns are null only if the training set was empty.
        """
        with_users = skew_aware_join(pairs, self.users, ["user_id"], "left")
        joined = skew_aware_join(
            with_users,
            self.products,
            ["product_id"],
            "left",
            pairs.groupBy("product_id").count(),
        )
        global_mean, min_rating, max_rating = (
            lit(value).cast("double")
            for value in (self.mean, self.lowest, self.highest)
        )
        unclamped = global_mean + zeroifnull("level") + zeroifnull("effect")
        return joined.select(
            *pairs.columns,
            least(greatest(unclamped, min_rating), max_rating).alias("prediction"),
            coalesce("mean_rating", global_mean).alias("baseline"),
        )


def fit_rating_model(ratings: DataFrame, damping: float = 2.0) -> RatingModel:
    """Fit product effects to the ratings, then user biases to the residuals (Koren's baseline predictor).

    ``damping`` is a pseudo-count of average ratings, which shrinks estimates based on few ratings towards 0.
    """
    training = filter_valid_ratings(ratings).select("user_id", "product_id", "rating")
    global_mean, min_rating, max_rating = training.agg(
        avg("rating"), F.min("rating"), F.max("rating")
    ).first()
    residual = col("rating") - (global_mean or 0.0)

    def damped_mean(value: Column) -> Column:
        return F.sum(value) / (count("*") + damping)

    effects = training.groupBy("product_id").agg(
        count("*").alias("n"), damped_mean(residual).alias("effect")
    )
    products = materialize(effects, "product-effects")
    per_user = join_summary(training, products, ["product_id"], "n").groupBy("user_id")
    users = per_user.agg(
        damped_mean(residual - col("effect")).alias("level"),
        avg("rating").alias("mean_rating"),
    )
    return RatingModel(
        global_mean,
        min_rating,
        max_rating,
        materialize(users, "user-levels"),
        products.drop("n"),
    )


def predict_held_out(ratings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the ratings before ``cutoff`` and predict each (user, product) pair rated at or after it.

    In addition to ``prediction`` and ``baseline``, each row has the inputs to ``compute_held_out_rmse``: the pair's
    rating count ``n_held_out``, ``actual_mean`` and ``actual_variance``.
    """
    timed_ratings = filter_valid_ratings(ratings, "rated_at")
    is_training = col("rated_at") < lit(cutoff)
    held_out_pairs = (
        timed_ratings.filter(~is_training)
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("n_held_out"),
            avg("rating").alias("actual_mean"),
            var_pop("rating").alias("actual_variance"),
        )
    )
    return fit_rating_model(timed_ratings.filter(is_training)).predict(held_out_pairs)


def compute_held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the model and of the baseline over all held-out ratings."""

    def rmse(prediction_col: str) -> Column:
        pair_mse = F.pow(col(prediction_col) - col("actual_mean"), 2) + col(
            "actual_variance"
        )
        return sqrt(F.sum(col("n_held_out") * pair_mse) / F.sum("n_held_out"))

    return predictions.agg(
        zeroifnull(F.sum("n_held_out")).alias("n_held_out"),
        rmse("prediction").alias("model_rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )
