"""Regression tests on the medium sample tables, using reference values computed independently of this library."""

import pytest

from trimeter import corpus_summary, silhouette_report, top_products
from trimeter.sources.tables import load_table, table_path


@pytest.mark.parametrize(
    "t, n_sampled, estimate, exact",
    [
        (20, 191, -0.174836, 0.011841),
        (40, 400, -0.143016, -0.003395),
        (1000, 500, -0.005164, -0.005164),
    ],
)
def test_silhouette_report_on_embeddings(
    spark, medium_dir, t, n_sampled, estimate, exact
):
    points_df = load_table(spark, medium_dir, "embeddings").toDF(
        "point_id", "features", "cluster_id"
    )
    assert tuple(silhouette_report(points_df, t).first()) == pytest.approx(
        (500, n_sampled, estimate, exact), abs=1e-6
    )


def test_corpus_summary_tokenizes_on_spaces_only(spark, medium_dir):
    summary_df = corpus_summary(load_table(spark, medium_dir, "documents"))
    assert tuple(summary_df.first()) == (1000, 95_039, 8, 768_342 / 95_039)


def test_top_products_with_order_quantities_as_ratings(spark, medium_dir):
    items_df, orders_df = (
        spark.read.parquet(table_path(medium_dir, name))
        for name in ("lineitem", "orders")
    )
    ratings_df = items_df.join(
        orders_df, items_df.l_orderkey == orders_df.o_orderkey
    ).selectExpr(
        "string(l_partkey) AS product_id",
        "string(o_custkey) AS user_id",
        "ceil(l_quantity / 10) AS rating",
    )
    expected = [
        "1519",
        "953",
        "637",
        "1240",
        "719",
        "958",
        "1132",
        "1287",
        "1475",
        "1508",
    ]
    assert [
        row.product_id for row in sorted(top_products(ratings_df, 10).collect())
    ] == expected
