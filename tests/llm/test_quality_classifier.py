"""All rated test documents are synthetic, including the low-quality ones."""

import math
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries
from trimeter.llm.ordinal_regression import (
    SparseRows,
    fit_ordinal,
    penalized_loss,
    tail_probabilities,
)
from trimeter.llm.quality_classifier import (
    QualityModel,
    grade_documents,
    filter_by_grade,
    train_quality_model,
)

RATINGS_SCHEMA = "doc_id long, grade double"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_columns = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_columns), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_columns,
    )


def make_text_for_grade(grade: int, seed: int) -> str:
    return {
        1: generate_prose(seed).upper(),
        3: generate_prose(seed) + " click here to win",
        5: generate_prose(seed),
    }[grade]


def reference_word_shape(word: str) -> str:
    char_classes = (
        (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        for char in word
    )
    return "".join(
        "".join(run)[: {"a": 1, "0": 1, "A": 2}.get(char_class)]
        for char_class, run in groupby(char_classes)
    )


def reference_score(text: str | None, weights: np.ndarray) -> float:
    raw_tokens = (
        re.split(r"(?<=\S)(?=\s)|(?<=[A-Za-z])(?=[.,;:!?])", text, flags=re.ASCII)
        if text
        else []
    )
    words = [token.lstrip() for token in raw_tokens]
    lowercased = [word.lower() for word in words]
    repeat_flags = [
        word in lowercased[max(pos - 2, 0) : pos] for pos, word in enumerate(lowercased)
    ]
    shapes = [
        f"shape {'echo' if is_repeat else reference_word_shape(word)}"
        for word, is_repeat in zip(words, repeat_flags)
    ]
    counts = Counter(
        zlib.crc32(feature.encode()) % len(weights) for feature in lowercased + shapes
    )
    return sum(
        weights[bucket] * math.sqrt(count / len(words))
        for bucket, count in counts.items()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    loss_args = to_sparse_rows(rng.normal(size=(40, 3))), np.arange(40) % 4, 3, 0.5
    params = rng.normal(size=6)
    loss_plus, loss_minus = (
        [penalized_loss(params + step, *loss_args)[0] for step in np.eye(6) / scale]
        for scale in (1e6, -1e6)
    )
    loss_deltas = np.subtract(loss_plus, loss_minus)
    assert penalized_loss(params, *loss_args)[1] == pytest.approx(
        np.array(loss_deltas) * 1e6 / 2, abs=1e-5
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.5, 0.0, 2.5]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_weights, fitted_thresholds = fit_ordinal(
        to_sparse_rows(features), levels, 3, penalty=0.1
    )
    assert fitted_weights == pytest.approx(
        weights, abs=0.07
    ) and fitted_thresholds == pytest.approx(thresholds, abs=0.07)
    assert (
        np.diff(tail_probabilities(features @ fitted_weights, fitted_thresholds)) <= 0
    ).all()


def test_every_active_feature_gets_nonzero_weight():
    n_rows, features_per_row = 1000, 10
    columns = np.arange(n_rows * features_per_row) + 5
    rows = SparseRows(
        columns, np.full(len(columns), 0.3), np.arange(n_rows + 1) * features_per_row
    )
    weights, _ = fit_ordinal(rows, np.arange(n_rows) % 2, 2 * len(columns), penalty=0.1)
    assert np.flatnonzero(weights).tolist() == columns.tolist()
    assert (
        (weights[columns] > 0) == np.repeat(np.arange(n_rows) % 2, features_per_row)
    ).all()


@pytest.mark.filterwarnings("ignore:invalid value")
def test_fit_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        fit_ordinal(
            to_sparse_rows(np.array([[1.0], [np.nan]])),
            np.array([0, 1]),
            1,
            penalty=0.1,
        )


def test_reloaded_model_handles_non_consecutive_grades_and_edge_case_rows(
    spark, tmp_path
):
    grades = {seed: (1, 3, 5)[seed % 3] for seed in range(100, 400)}
    rated_rows = [
        (seed, make_text_for_grade(grade, seed)) for seed, grade in grades.items()
    ]
    invalid_ratings = [(None, 5), (100, None), (101, float("nan")), (999, 2)]
    ratings_df = create_df(
        spark, [*grades.items(), *grades.items(), *invalid_ratings], RATINGS_SCHEMA
    )
    trained_model = train_quality_model(
        documents(spark, rated_rows + EDGE_CASE_ROWS, clashing=True),
        ratings_df,
        250,
        4096,
    )
    trained_model.save(spark, f"{tmp_path}/m")
    model = QualityModel.load(spark, f"{tmp_path}/m")
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    docs = documents(
        spark,
        [(10 * grade, make_text_for_grade(grade, 0)) for grade in (1, 3, 5)]
        + EDGE_CASE_ROWS,
        clashing=True,
    )
    graded_rows = collect_rows(grade_documents(docs, model, min_grade=2))
    by_id = {doc_id: values for doc_id, *values in graded_rows}
    assert [by_id[doc_id][0] for doc_id in (10, 30, 50)] == pytest.approx(
        [1, 3, 5], abs=0.4
    )
    assert [by_id[doc_id][2] for doc_id in (10, 30, 50)] == [
        False,
        True,
        True,
    ] and by_id[-3] == by_id[2**40]
    filtered_df = filter_by_grade(docs, model, min_grade=2)
    assert (
        len(graded_rows) == 3 + len(EDGE_CASE_ROWS)
        and filtered_df.columns == docs.columns
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, _, is_kept in graded_rows if is_kept],
    )
    assert grade_documents(documents(spark, []), model, 2).collect() == []


@pytest.mark.parametrize(
    "ratings, expected", [([], (1, None, None, True)), ([(1, 2)], (1, 2.0, 0.0, False))]
)
def test_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, [(1, None)])
    assert collect_rows(
        grade_documents(
            docs,
            train_quality_model(docs, create_df(spark, ratings, RATINGS_SCHEMA)),
            3,
        )
    ) == [expected]


def test_accuracy_on_held_out_labels(spark, large_dir):
    docs = queries.read_corpus_table(spark, large_dir)
    model = queries.train_quality_model_from_labels(
        docs.where("doc_id % 4 != 0"), large_dir
    )
    graded_df = grade_documents(docs.where("doc_id % 4 = 0"), model, queries.GOOD)
    held_out_pdf = graded_df.join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    keep_rates = held_out_pdf.groupby(["quality", "toxic"]).kept.mean()
    assert (
        keep_rates[1, 0] > 0.98 and keep_rates[0, 0] < 0.05 and keep_rates[1, 1] < 0.3
    )


def test_query_matches_reference_scores(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    expected = []
    model = queries.train_quality_model_from_labels(docs, sample_dir)
    assert model.grades.tolist() == [queries.JUNK, queries.TOXIC, queries.GOOD]
    for doc_id, text, *_ in collect_rows(docs):
        score = reference_score(text, model.weights)
        p_above_junk, p_good = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        expected.append((doc_id, p_above_junk + p_good, p_good, p_good >= 0.5))
    assert_same_rows(
        queries.quality_grades(spark, sample_dir), expected, tolerance=1e-5
    )
