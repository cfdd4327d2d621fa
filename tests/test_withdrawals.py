"""Test that excluding raters matches a full recomputation while reading only a small fraction of the index."""

from pyspark.sql.functions import expr

from tests.support import assert_same_rows, get_bytes_read, create_df, collect_rows
from trimeter import cli
from trimeter.jobs.withdrawals import index_ratings, scores_without_raters
from trimeter.operators.ratings.normalize import max_normalized_rating


def test_excluding_raters_lowers_keeps_or_nulls_product_scores(spark, tmp_path, capsys):
    rows = [
        ("falls", "u1", 5.0),
        ("stays", "u1", 1.0),
        ("goes", "u1", 3.0),
        ("goes", "u1", 3.0),
        ("falls", None, 5.0),
    ]
    rows += [("falls", "u2", 2.0), ("stays", "u2", 4.0), ("apart", "u2", 3.0)]
    create_df(
        spark, rows, "product_id string, user_id string, rating double"
    ).write.parquet(f"{tmp_path}/ratings")
    cli.main(f"index-ratings {tmp_path}/ratings --output {tmp_path}/index".split())
    cli.main(
        f"without-raters {tmp_path}/index u1 u1 unknown --output {tmp_path}/out".split()
    )
    expected = [
        ("falls", 2, 2.0, 1, -1.0),
        ("stays", 2, 1.0, 1, 1.0),
        ("goes", 2, 0.0, 2, None),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/scores"), expected)
    assert [
        line.split(" = ")[1] for line in capsys.readouterr().out.splitlines()[1:]
    ] == ["4", "3", "1", "1"]


def test_excluding_one_rater_reads_small_fraction_of_skewed_index(spark, tmp_path):
    user_expr = "if(id % 3 = 0, 'shared', md5(string(id div 2))) AS user_id"
    ratings_df = spark.range(200_000).selectExpr(
        "md5(string(id div 4)) AS product_id", user_expr, "hash(id) / 1e9 AS rating"
    )
    ratings_df.write.parquet(f"{tmp_path}/ratings")
    index_ratings(spark, f"{tmp_path}/ratings", f"{tmp_path}/index")
    index_bytes = sum(
        file.stat().st_size for file in (tmp_path / "index").rglob("*.parquet")
    )
    bytes_before = get_bytes_read(spark)
    scores_df = scores_without_raters(
        f"{tmp_path}/index", spark.sql("SELECT md5('5') AS user_id")
    )
    actual = collect_rows(scores_df.select("product_id", "max_without"))
    assert get_bytes_read(spark) - bytes_before < index_bytes / 8
    recomputed_df = max_normalized_rating(ratings_df.filter("user_id != md5('5')"))
    assert_same_rows(actual, recomputed_df.filter(expr("product_id = md5('2')")))
