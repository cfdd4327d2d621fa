"""All test documents are synthetic, including the low-quality ones."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)
from trimeter.llm import queries, queries_sql
from trimeter.llm.quality_rules import (
    drop_outliers,
    fails_base_rules,
    evaluate_quality_rules,
)
from trimeter.llm.robust_covariance import chi_square_quantile, add_robust_distances
from trimeter.llm.text_statistics import text_statistics


def plain_counts(text: str) -> tuple:
    """Count words, code points in words, symbols, duplicate lines, words in repeated 5-grams, and uppercase letters."""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_capitals = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_capitals,
    )


def reference_robust_distances(
    points: np.ndarray, std_floors: list[float]
) -> np.ndarray:
    """Compute robust Mahalanobis distances by exhaustive search. The chi-square factors and cutoff assume five features."""

    def estimate_mean_and_covariance(
        subset: np.ndarray, consistency_factor: float
    ) -> tuple:
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.diag(np.square(std_floors))

    def squared_mahalanobis(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )

    candidates = (
        estimate_mean_and_covariance(np.array(subset), 1.912207)
        for subset in combinations(points, len(points) // 2 + 1)
    )
    raw_sq_distances = squared_mahalanobis(
        *min(candidates, key=lambda candidate: np.linalg.det(candidate[1]))
    )
    return np.sqrt(
        squared_mahalanobis(
            *estimate_mean_and_covariance(
                points[raw_sq_distances <= 12.832502], 1.055533
            )
        )
    )


def test_distances_and_flags_match_exhaustive_search(spark):
    texts = [
        generate_prose(seed, 40 + 9 * seed, words_per_line=6 + seed) + " #" * (seed % 2)
        for seed in range(11)
    ]
    texts += [
        generate_prose(11).upper(),
        generate_prose(12).replace(" ", " <> "),
        generate_prose(13).replace("a", "aaaaaaaaaaaa"),
    ]
    failing_texts = ["too short", generate_prose(14, 60) * 2]
    words, chars, symbols, duplicate_lines, repeated_words, capitals = np.array(
        list(map(plain_counts, texts))
    ).T
    arcsine_ratios = np.arcsin(
        np.sqrt(
            [
                symbols / chars,
                capitals / chars,
                duplicate_lines / words,
                repeated_words / words,
            ]
        )
    )
    distances = reference_robust_distances(
        np.vstack([np.log(chars / words), arcsine_ratios]).T, [0.08, 0.04] * 2 + [0.1]
    )

    expected = []
    for doc_id, (text, distance) in enumerate(
        zip(texts + failing_texts, [*distances.tolist(), None, None])
    ):
        *counts, n_capitals = plain_counts(text)
        expected.append(
            (
                doc_id,
                *counts,
                text in failing_texts,
                text in texts and distance**2 <= 25.745,
                n_capitals,
                distance,
            )
        )
    docs = documents(spark, list(enumerate(texts + failing_texts)))
    assert_same_rows(evaluate_quality_rules(docs), expected, tolerance=1e-4)
    assert [row[7] for row in expected] == [True] * 11 + [False] * 5
    assert_same_rows(
        docs.where(fails_base_rules()).select("text"),
        [(text,) for text in failing_texts],
    )


def test_text_statistics_match_known_values(spark):
    cases = {
        "": (0, 0, 0, 0, 0, 0),
        " É😀\xa0x\t<#>\v|\r\n": (3, 8, 4, 0, 0, 1),
        "a\n \na\n \na \na": (4, 4, 0, 2, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6, 0),
        "x a b c d e f y a b c\nd e f z a b c d": (19, 19, 0, 0, 12, 0),
    }
    texts_df = create_df(spark, [(text,) for text in cases], "text string")
    result_df = texts_df.select(
        "text", text_statistics(col("text")).alias("counts")
    ).select("text", "counts.*")
    assert_same_rows(result_df, [(text, *counts) for text, counts in cases.items()])


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(*case) for case in [(0.5, 2), (0.975, 5), (0.999, 1)]]
    assert actual == pytest.approx([1.3863, 12.8325, 10.8276], abs=1e-4)


def test_robust_distances_resist_masking_with_one_third_outliers(spark):
    rng = np.random.default_rng(3)
    inliers = rng.multivariate_normal([5, 5], [[1, 0.97], [0.97, 1]], 600)
    # The outliers fall within each feature's usual range but violate the correlation between features.
    points = np.vstack([inliers, rng.normal([6.5, 3.5], 0.25, (300, 2))])

    def mahalanobis_distances(sample: np.ndarray) -> np.ndarray:
        deviations = points - sample.mean(axis=0)
        return np.sqrt(
            np.einsum(
                "ij,jk,ik->i", deviations, np.linalg.inv(np.cov(sample.T)), deviations
            )
        )

    rows = [(i, "many", *point) for i, point in enumerate(points.tolist())] + [
        (900, "alone", 1.0, 2.0)
    ]
    result_df = add_robust_distances(
        create_df(spark, rows, "id long, cohort string, x0 double, x1 double"),
        [1e-3, 1e-3],
    )
    *robust_distances, singleton_distance = [
        distance for *_, distance in sorted(collect_rows(result_df))
    ]
    assert (
        mahalanobis_distances(points)[600:].max() < 3
        and min(robust_distances[600:]) > 6
        and singleton_distance == 0
    )
    assert robust_distances == pytest.approx(
        mahalanobis_distances(inliers), rel=0.1, abs=0.1
    )


def test_drops_outliers_per_group_and_handles_edge_case_rows(spark, either_plan):
    def make_table_text(seed: int) -> str:
        return generate_prose(seed).replace(" ", " | ")

    good_rows = [
        (100 + seed, generate_prose(seed), "en", "web") for seed in range(20, 40)
    ]
    good_rows += [
        (200 + seed, make_table_text(seed), "en", None) for seed in range(12)
    ] + [(300, generate_prose(1).upper(), None, "en")]
    bad_rows = [
        (1, make_table_text(1), "en", "web"),
        (None, generate_prose(2).upper(), "en", "web"),
        (120, "spam " * 50, "en", "web"),
    ]
    bad_rows += [bad_rows[0], (3, generate_prose(3), "en", None)]
    edge_case_rows = [(*row, "en", "web") for row in EDGE_CASE_ROWS]
    docs = documents(spark, good_rows + bad_rows + edge_case_rows, clashing=True)
    filtered_df = drop_outliers(docs)
    expected = good_rows + [
        row for row in edge_case_rows if len((row[1] or "").split()) >= 10
    ]
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df,
        [(*row, len(row[1]), *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_empty_input(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_sql_and_keeps_good_documents_without_python_udfs(
    spark, medium_dir
):
    result_df = queries.quality_outliers(spark, medium_dir)
    assert_matches_sql(
        result_df.drop("kept", "n_capitals", "distance"),
        queries_sql.TEXT_STATISTICS,
        medium_dir,
    )
    labelled_pdf = result_df.join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    keep_rates = labelled_pdf[labelled_pdf.n_words >= 10].groupby("quality").kept.mean()
    assert (
        keep_rates[1] > 0.97
        and keep_rates[0] < 0.3
        and not labelled_pdf.kept[labelled_pdf.base_failed].any()
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
