import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    is_near_quantile,
    parametrize_tables,
    collect_rows,
    run_sql,
    parse_utc,
)
from trimeter.operators.ratings import recommend, similarity
from trimeter.operators.ratings.normalize import normalize_ratings, user_mean_rating
from trimeter.operators.ratings.prediction import (
    compute_held_out_rmse,
    predict_held_out,
)
from trimeter.operators.ratings.ranking import top_products, top_products_report
from trimeter.queries import ratings as queries
from trimeter.queries import ratings_sql
from trimeter.settings import ROWS_PER_SALT_BUCKET, temporarily
from trimeter.sources.tables import load_table

RATINGS_SCHEMA = "product_id string, user_id string, rating double"
INVALID_RATINGS = [
    (None, "u1", 1.0),
    ("p1", None, 1.0),
    ("p1", "u1", None),
    ("p1", "u1", math.nan),
    ("p9", "u9", math.inf),
]
WORKED_EXAMPLE = [
    *[
        ("p1", "u1", 5.0),
        ("p2", "u1", 1.0),
        ("p3", "u1", 1.0),
        ("p2", "u2", 5.0),
        ("p3", "u2", 1.0),
    ],
    *[("p4", "u2", 1.0), ("p5", "u3", 4.0), ("p3", "u4", 4.0), ("p3", "u4", 2.0)],
]


def generate_two_group_ratings(
    n_users: int, n_products: int, density: float
) -> list[tuple]:
    """Generate ratings where users prefer products of the same ID parity. The first six users rate every product."""
    rng = np.random.default_rng(3)
    return [
        (
            f"p{product:02d}",
            f"u{user:02d}",
            float((4 if (user + product) % 2 == 0 else 2) + rng.integers(-2, 3) / 2),
        )
        for user in range(n_users)
        for product in range(n_products)
        if user < 6 or rng.random() < density
    ]


def reference_rating_vectors(rows: list[tuple]) -> dict[str, dict[str, float]]:
    by_user = defaultdict(list)
    by_pair = defaultdict(list)
    for product, user, rating in rows:
        by_user[user].append(rating)
        by_pair[product, user].append(rating)
    vectors = defaultdict(dict)
    for (product, user), values in by_pair.items():
        vectors[product][user] = float(np.mean(values) - np.mean(by_user[user]))
    return vectors


def reference_neighbours(vectors: dict, limit: int, min_common: int) -> list[tuple]:
    norms = {
        product: math.hypot(*vector.values()) for product, vector in vectors.items()
    }
    neighbours = []
    for product, vector in vectors.items():
        scored = []
        for other, other_vector in vectors.items():
            common_users = vector.keys() & other_vector.keys()
            if (
                other != product
                and len(common_users) >= min_common
                and min(norms[product], norms[other]) >= 1e-9
            ):
                dot = sum(vector[user] * other_vector[user] for user in common_users)
                scored.append(
                    (other, len(common_users), dot / norms[product] / norms[other])
                )
        ranked = sorted(
            (row for row in scored if round(row[2], 6) > 0),
            key=lambda row: (-round(row[2], 6), row[0]),
        )
        neighbours += [
            (product, rank, *row) for rank, row in enumerate(ranked[:limit], 1)
        ]
    return neighbours


def test_worked_example(spark, either_plan):
    ratings = create_df(spark, WORKED_EXAMPLE + INVALID_RATINGS, RATINGS_SCHEMA)
    assert_same_rows(
        user_mean_rating(ratings),
        [("u1", 3, 7 / 3), ("u2", 3, 7 / 3), ("u3", 1, 4.0), ("u4", 2, 3.0)],
    )
    assert_same_rows(
        top_products_report(ratings, 10),
        [
            (1, "p1", 8 / 3, "Product p1 maxNormRating 2.6666667"),
            (2, "p2", 8 / 3, "Product p2 maxNormRating 2.6666667"),
            (3, "p3", 1.0, "Product p3 maxNormRating 1.0"),
            (4, "p5", 0.0, "Product p5 maxNormRating 0.0"),
            (5, "p4", -4 / 3, "Product p4 maxNormRating -1.3333334"),
        ],
    )


def test_scores_differing_only_by_floating_point_error_are_tied(spark):
    rows = [
        ("a", "u", 5.0),
        ("x", "u", 1.0),
        ("x", "u", 1.0),
        ("b", "v", 4.0),
        ("x", "v", 0.0),
        ("x", "v", 0.0),
    ]
    assert 5 - 7 / 3 < 4 - 4 / 3
    assert_same_rows(
        top_products(create_df(spark, rows, RATINGS_SCHEMA), 2),
        [(1, "a", 8 / 3), (2, "b", 8 / 3)],
    )


def test_normalized_ratings_sum_to_zero_per_user(spark, sample_dir):
    sums = (
        normalize_ratings(load_table(spark, sample_dir, "ratings"))
        .groupBy("user_id")
        .agg(F.sum("norm_rating"))
    )
    assert max(abs(total) for _, total in collect_rows(sums)) < 1e-9


@parametrize_tables("large_dir", "awkward_dir", "empty_dir")
def test_quantiles_are_within_one_percent_rank_error(spark, tables):
    values = defaultdict(list)
    for product, _, _, value in collect_rows(
        run_sql(ratings_sql.NORMALIZED_RATINGS, tables)
    ):
        values[product].append(value)
    estimates = collect_rows(queries.approx_norm_rating_quantiles(spark, tables))
    assert len(estimates) == len(values)
    for product, n, p50, p90 in estimates:
        assert n == len(values[product]) and p50 <= p90
        assert is_near_quantile(p50, values[product], 0.5) and is_near_quantile(
            p90, values[product], 0.9
        )


@pytest.mark.parametrize("min_common", [1, 3, 8])
def test_similarity_is_exact_with_many_heavy_users(
    spark, large_scale_plans, monkeypatch, min_common
):
    monkeypatch.setattr(similarity, "CHUNK_SIZE", 4)
    monkeypatch.setattr(similarity, "HEAVY_BASKET", 5)
    monkeypatch.setattr(similarity, "MAX_HEAVY_USERS", 15)
    rows = generate_two_group_ratings(n_users=40, n_products=20, density=0.25)
    rows += rows[:9] + [("flat", f"single{user}", 3.0) for user in range(9)]
    actual = similarity.find_similar_products(
        create_df(spark, rows + INVALID_RATINGS, RATINGS_SCHEMA),
        neighbours=4,
        min_common=min_common,
    )
    assert_same_rows(
        actual, reference_neighbours(reference_rating_vectors(rows), 4, min_common)
    )


@pytest.mark.parametrize(
    "int_range", [similarity.INT_RANGE, 0], ids=["four_bytes", "eight_bytes"]
)
def test_similarity_is_exact_when_all_ratings_are_distinct(
    spark, monkeypatch, int_range
):
    monkeypatch.setattr(similarity, "CHUNK_SIZE", 8)
    monkeypatch.setattr(similarity, "INT_RANGE", int_range)
    base_rows = generate_two_group_ratings(n_users=40, n_products=20, density=0.25)
    rows = [
        (product, user, rating + math.sin(index))
        for index, (product, user, rating) in enumerate(base_rows + base_rows[-30:])
    ]
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 8}):
        actual = similarity.find_similar_products(
            create_df(spark, rows + INVALID_RATINGS, RATINGS_SCHEMA),
            neighbours=4,
            min_common=7,
        )
        assert_same_rows(
            actual, reference_neighbours(reference_rating_vectors(rows), 4, 7)
        )


def test_recommendations_match_brute_force_and_user_preferences(spark):
    rows = generate_two_group_ratings(n_users=60, n_products=30, density=0.3) + [
        ("p00", "newcomer", 3.0)
    ]
    vectors = reference_rating_vectors(rows)
    neighbours = reference_neighbours(vectors, 10, 5)
    expected = []
    for user in {user for _, user, _ in rows}:
        scored = []
        for product, vector in vectors.items():
            if user not in vector:
                neighbour_ratings = [
                    (s, vectors[p].get(user, 0))
                    for p, _, q, _, s in neighbours
                    if q == product
                ]
                positive_ratings = [
                    (s, value) for s, value in neighbour_ratings if value > 1e-9
                ]
                total_weight = (
                    sum(s for s, _ in positive_ratings) + recommend.AFFINITY_DAMPING
                )
                affinity = (
                    sum(s * value for s, value in positive_ratings) / total_weight
                )
                quality = round(
                    sum(vector.values()) / (len(vector) + recommend.QUALITY_DAMPING), 6
                )
                scored.append((product, quality + affinity, affinity))
        expected += [
            (user, rank, *row)
            for rank, row in enumerate(sorted(scored, key=lambda row: -row[1])[:3], 1)
        ]

    actual = collect_rows(
        recommend.recommend_products(
            create_df(spark, rows + INVALID_RATINGS, RATINGS_SCHEMA), per_user=3
        )
    )
    assert_same_rows(actual, expected)
    matches_preference = [
        (int(user[1:]) + int(product[1:])) % 2 == 0
        for user, _, product, _, _ in actual
        if user != "newcomer"
    ]
    assert np.mean(matches_preference) > 0.85


def test_recommendations_are_independent_of_salting_threshold(spark):
    rows = generate_two_group_ratings(n_users=60, n_products=30, density=0.3)
    ratings = create_df(spark, rows + rows[-40:] + INVALID_RATINGS, RATINGS_SCHEMA)
    expected = collect_rows(recommend.recommend_products(ratings, per_user=3))
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 9}):
        assert_same_rows(recommend.recommend_products(ratings, per_user=3), expected)


def test_predictions_beat_user_mean_baseline_and_report_correct_rmse(spark, medium_dir):
    ratings = run_sql(ratings_sql.NORMALIZED_RATINGS_AS_OF, medium_dir).to_pandas()
    is_training = ratings.rated_at < queries.HOLDOUT_START
    training = ratings[is_training]
    held_out = ratings[~is_training]
    baseline = held_out.user_id.map(training.groupby("user_id").rating.mean()).fillna(
        training.rating.mean()
    )
    baseline_rmse = math.sqrt(((held_out.rating - baseline) ** 2).mean())

    predictions = predict_held_out(
        load_table(spark, medium_dir, "ratings"), queries.HOLDOUT_START
    )
    joined = held_out.merge(
        predictions.toPandas(), on=["user_id", "product_id"], validate="many_to_one"
    )
    model_rmse = math.sqrt(((joined.rating - joined.prediction) ** 2).mean())
    assert len(joined) == len(held_out) and model_rmse < 0.8 * baseline_rmse
    assert joined.prediction.between(training.rating.min(), training.rating.max()).all()
    assert_same_rows(
        compute_held_out_rmse(predictions), [(len(held_out), model_rmse, baseline_rmse)]
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark):
    def predict(held_out_rating: float, cutoff: str) -> list[tuple]:
        rows = [
            (*row, parse_utc("2025-01-01")) for row in WORKED_EXAMPLE + INVALID_RATINGS
        ] + [("p1", "u1", 99.0, None)]
        rows += [
            (*pair, held_out_rating, parse_utc("2025-06-01"))
            for pair in [("p1", "u2"), ("new", "new")]
        ]
        predictions = predict_held_out(
            create_df(spark, rows, f"{RATINGS_SCHEMA}, rated_at timestamp"),
            parse_utc(cutoff),
        )
        return sorted(
            collect_rows(predictions.select("user_id", "product_id", "prediction"))
        )

    low_rating_predictions = predict(1.0, "2025-06-01")
    assert_same_rows(low_rating_predictions, predict(5.0, "2025-06-01"))
    assert low_rating_predictions[0] == ("new", "new", pytest.approx(24 / 9))
    assert {prediction for _, _, prediction in predict(1.0, "2020-01-01")} == {None}


def test_predictions_recover_synthetic_user_and_product_effects(spark, either_plan):
    rng = np.random.default_rng(9)
    user_effects = rng.normal(0, 0.5, 30)
    product_effects = rng.normal(0, 1, 20)
    pairs = zip(np.minimum(rng.integers(0, 45, 900), 29), rng.integers(0, 20, 900))
    rows = [
        (
            f"p{p}",
            f"u{u}",
            3 + user_effects[u] + product_effects[p] + rng.normal(0, 0.1),
        )
        for u, p in pairs
    ] + INVALID_RATINGS
    dated_rows = [
        (*row, parse_utc("2025-06-02" if index % 5 == 0 else "2025-05-31"))
        for index, row in enumerate(rows)
    ]
    predictions = predict_held_out(
        create_df(spark, dated_rows, f"{RATINGS_SCHEMA}, rated_at timestamp"),
        parse_utc("2025-06-01"),
    )
    n_held_out, model_rmse, baseline_rmse = compute_held_out_rmse(predictions).first()
    assert n_held_out == 180 and model_rmse < 0.25 * baseline_rmse


@parametrize_tables("awkward_dir", "empty_dir")
def test_recommends_up_to_ten_unrated_products_per_user(
    spark, large_scale_plans, tables
):
    rated = defaultdict(set)
    recommended = defaultdict(dict)
    for product, user, _, _ in collect_rows(
        run_sql(ratings_sql.NORMALIZED_RATINGS, tables)
    ):
        rated[user].add(product)
    for user, rank, product, _, _ in collect_rows(
        queries.recommend_products(spark, tables)
    ):
        recommended[user][product] = rank
    catalogue = set().union(*rated.values())
    assert recommended.keys() <= rated.keys()
    for user, rated_products in rated.items():
        assert recommended[user].keys() <= catalogue - rated_products
        assert sorted(recommended[user].values()) == list(
            range(1, min(len(catalogue - rated_products), 10) + 1)
        )
