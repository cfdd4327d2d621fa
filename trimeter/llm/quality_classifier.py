"""Quality classifier trained on graded ratings using ordinal regression over hashed text features.

All grades share one weight per feature and differ only in their thresholds, so the predicted probability of reaching a
grade never increases with the grade. The model is fitted on a bounded sample and then used to score every document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from trimeter.arguments import require_positive
from trimeter.functions.numbers import is_finite
from trimeter.llm.batches import (
    map_slices,
    sizes_to_offsets,
    per_worker,
    slice_batch,
    to_lists,
)
from trimeter.llm.corpus import row_key, select_texts, sanitize_text
from trimeter.llm.hashed_features import FeatureHasher
from trimeter.llm.ordinal_regression import SparseRows, fit_ordinal, tail_probabilities
from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.shipping import ship_package


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the ascending training ``grades``, the ``thresholds`` between them and a weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

        A null or empty text has no features and scores 0. A model trained without any ratings predicts nulls.
        """
        ship_package(SparkSession.active())

        @arrow_udf("expected_grade double, tail_probability double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            hasher = per_worker(FeatureHasher, len(self.weights))
            batches = slice_batch(pa.record_batch({"text": texts}))
            scores = np.concatenate(
                [
                    hasher.features(batch["text"]).times(self.weights)
                    for batch in batches
                ]
            )
            grade_probs = -np.diff(
                tail_probabilities(scores, self.thresholds), append=0
            )[:, : len(self.grades)]
            columns = grade_probs @ self.grades, np.minimum(
                grade_probs @ (self.grades >= min_grade), 1
            )
            null_mask = np.full(len(scores), len(self.grades) == 0)
            columns = [pa.array(column, mask=null_mask) for column in columns]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        # Mark the UDF nondeterministic so the optimizer cannot move or duplicate it when pushing down a filter.
        return predict_udf.asNondeterministic()(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        columns = {
            name: pa.array([values], pa.list_(pa.float64()))
            for name, values in vars(self).items()
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(
            **{
                name: np.array(values)
                for name, values in spark.read.parquet(path).first().asDict().items()
            }
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    n_buckets: int = 1 << 18,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and a low-cardinality numeric ``grade`` (higher is better).

    At most ``max_examples`` rated documents are sampled by id hash. Only their feature vectors, with at most
    ``n_buckets`` entries each, are collected to the driver. Ratings with a null id, a non-finite grade or no matching
    document are ignored. Duplicate rows count once, but distinct grades for the same document each count. Every bucket
    used by the sample gets a weight, ``penalty`` is the only regularization, and the fit runs to convergence.
    """
    require_positive(max_examples=max_examples, n_buckets=n_buckets)
    if not penalty > 0:
        raise ValueError(f"penalty must be positive, got {penalty!r}")
    labels, features = _build_training_set(docs, ratings, max_examples, n_buckets)
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(n_buckets))
    weights, thresholds = fit_ordinal(features, levels, n_buckets, penalty)
    return QualityModel(grades, thresholds, weights)


def _build_training_set(
    docs: DataFrame, ratings: DataFrame, max_examples: int, n_buckets: int
) -> tuple[np.ndarray, SparseRows]:
    """Sample the rated documents and collect their grades and feature vectors."""
    valid_ratings = ratings.selectExpr(
        "bigint(doc_id) AS doc_id", "double(grade) AS grade"
    ).filter(is_finite("grade"))
    matched_ratings = valid_ratings.distinct().join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        max_examples
    )
    texts = docs.select(
        "doc_id", row_key()["content"].alias("content"), sanitize_text().alias("text")
    )
    examples = texts.join(broadcast(sample), "doc_id").distinct()

    def vectorize(batch: pa.RecordBatch) -> list:
        features = per_worker(FeatureHasher, n_buckets).features(batch["text"])
        vectors = [
            to_lists(entries, features.offsets)
            for entries in (features.columns, features.values)
        ]
        return [batch["doc_id"], batch["content"], batch["grade"], *vectors]

    schema = "doc_id long, content long, grade double, columns array<int>, values array<float>"
    # The second limit only matters when duplicate ids have different texts.
    table = (
        map_slices(examples, vectorize, schema)
        .orderBy("content", "doc_id", "grade")
        .limit(max_examples)
        .toArrow()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    offsets = sizes_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    return table["grade"].to_numpy(), SparseRows(columns, values, offsets)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the prediction and ``kept`` for every row, including duplicates. Other columns are ignored.

    A document is kept if P(grade >= ``min_grade``) is at least ``min_probability``, or if the model was trained without
    any ratings.
    """
    predictions = select_texts(docs).select(
        "doc_id", model.predict("text", min_grade).alias("prediction")
    )
    return predictions.select(
        "doc_id",
        "prediction.*",
        _passes_threshold(col("prediction"), min_probability).alias("kept"),
    )


def filter_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as kept, preserving all columns."""
    return repartition_small_input(docs, "doc_id").filter(
        _passes_threshold(model.predict("text", min_grade), min_probability)
    )


def _passes_threshold(prediction: Column, min_probability: float) -> Column:
    return coalesce(prediction["tail_probability"] >= min_probability, lit(True))
