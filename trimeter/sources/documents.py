"""Readers for corpora with one document per line. Empty lines also count as documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
)

from trimeter.functions.text import lines
from trimeter.plans.partitions import repartition_small_input
from trimeter.sources.lines import is_table, read_text_files


def read_documents(
    spark: SparkSession,
    path: str,
    min_partitions: int = 1,
    file_format: str | None = None,
) -> DataFrame:
    """Read ``doc_id`` and ``text`` from a table with those columns, or from the lines of text files.

    IDs generated for text lines are unique but depend on the file splits; use ``read_file_lines`` for line numbers.
    """
    if is_table(spark, path, file_format):
        docs_df = spark.read.parquet(path)
    else:
        docs_df = spark.read.text(path).select(
            monotonically_increasing_id().alias("doc_id"),
            make_valid_utf8("value").alias("text"),
        )
    return repartition_small_input(
        docs_df.select("doc_id", "text"), "doc_id", min_partitions
    )


def read_file_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``text`` from text files, or from a table with one file's content per row."""
    if is_table(spark, path, file_format):
        return split_into_lines(read_documents(spark, path, file_format="parquet"))
    return read_text_files(spark, path).select(
        "file_id", col("line_no").cast("int"), col("line").alias("text")
    )


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode each ``text`` into unmodified lines numbered from 1, renaming ``doc_id`` to ``file_id``."""
    exploded_df = files_df.select(
        "doc_id", posexplode(lines(col("text"))).alias("index", "line")
    )
    return exploded_df.select(
        col("doc_id").alias("file_id"),
        (col("index") + 1).alias("line_no"),
        col("line").alias("text"),
    )
