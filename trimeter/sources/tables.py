"""Input tables for the built-in queries, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "product_id string, user_id string, rating double, rated_at timestamp_ltz, arrived_at timestamp_ltz",
    "rating_lines": "line_id bigint, line string, arrived_at timestamp_ltz",
    "point_lines": "line_id bigint, line string, arrived_at timestamp_ltz",
    "map_points": "point_id bigint, features array<double>, cluster_id int, observed_at timestamp_ltz",
    "feature_points": "point_id bigint, features array<double>, cluster_id int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "clustering_runs": "run_id bigint, run_name string, k int",
    "run_labels": "point_id bigint, run_id bigint, cluster_id int, labelled_at timestamp_ltz",
    "doc_lines": "doc_id bigint, text string, feed string, arrived_at timestamp_ltz",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table listed in ``SCHEMAS``. The explicit schema avoids opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
