"""Readers for numbered text lines, and helpers shared by the line parsers.

A parser returns every line with a rejection ``reason`` that is null for valid lines. Only rejected lines
keep their raw text in ``line``.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    format_string,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    when,
)

from trimeter.arguments import require_path
from trimeter.functions.binding import evaluate_once
from trimeter.functions.text import comma_fields
from trimeter.plans.partitions import estimate_size_bytes, repartition_small_input
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join
from trimeter.sinks.files import read_bytes

FORMATS = ("parquet", "text")

# Parquet's magic number, and the first byte of the page header or footer that follows it.
PARQUET_MAGIC = b"PAR1\x15"

# With this many full-size splits per core, split boundaries stay the same even if the cluster grows by this factor.
STABLE_SPLITS_PER_CORE = 16


def is_table(spark: SparkSession, path: str, file_format: str | None = None) -> bool:
    """Return whether ``path`` should be read as Parquet rather than text. Parquet content is never read as text.

    Without a ``file_format``, Parquet is detected from a ``.parquet`` suffix or the first file's magic bytes.
    """
    require_path(path=path)
    if file_format not in (None, *FORMATS):
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")
    if file_format == "parquet" or (
        file_format is None and path.rstrip("/").endswith(".parquet")
    ):
        return True
    first_file = min(spark.read.text(path).inputFiles(), default=None)
    is_parquet = (
        first_file is not None
        and read_bytes(spark, unquote(first_file), len(PARQUET_MAGIC)) == PARQUET_MAGIC
    )
    if is_parquet and file_format == "text":
        raise ValueError(f"{first_file} is a Parquet file, and cannot be read as text")
    return is_parquet


def read_lines(
    spark: SparkSession,
    path: str,
    min_partitions: int = 1,
    file_format: str | None = None,
) -> DataFrame:
    """Read ``line_id`` and ``line`` from a table with those columns, or from a text file, directory or glob."""
    source_df = (
        spark.read.parquet(path)
        if is_table(spark, path, file_format)
        else read_text_files(spark, path)
    )
    return repartition_small_input(
        source_df.select("line_id", "line"), "line_id", min_partitions
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the UTF-8 files at ``path`` as ``file``, ``file_id``, ``line_no``, ``line_id`` and ``line``.

    Files are numbered from 1 in path order. ``line_no`` counts within a file and ``line_id`` across all
    files, so neither depends on how Spark splits the files, and sampling by ID is reproducible.
    """
    text_df = spark.read.text(path)
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        make_valid_utf8("value").alias("line"),
    )
    if not _has_stable_splits(text_df):
        lines_df = materialize(lines_df, "lines")
    offsets_df = materialize(_compute_split_offsets(lines_df), "splits")
    offset_from_end = col("last") - col("serial")
    split_error = raise_error(
        f"{path} was split differently in two passes; were the file settings changed?"
    )

    def compute_line_number(end_col: str) -> Column:
        return when(
            offset_from_end.between(0, col("count") - 1), col(end_col) - offset_from_end
        ).otherwise(split_error)

    return skew_aware_join(
        lines_df, offsets_df, ["file", "start"], "left", counts=offsets_df
    ).select(
        "file",
        "file_id",
        compute_line_number("last_line_no").alias("line_no"),
        compute_line_number("last_line_id").alias("line_id"),
        "line",
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each split's line ``count`` and the serial (``last``), line number and line ID of its last line.

    The result is small: one row per file split, the same list Spark already holds to plan the scan.
    """
    splits_df = lines_df.groupBy("file", "start").agg(
        count("*").alias("count"), F.max("serial").alias("last")
    )
    return splits_df.select(
        "*",
        dense_rank().over(Window.orderBy("file")).cast("long").alias("file_id"),
        F.sum("count")
        .over(Window.partitionBy("file").orderBy("start"))
        .alias("last_line_no"),
        F.sum("count").over(Window.orderBy("file", "start")).alias("last_line_id"),
    )


def _has_stable_splits(text_df: DataFrame) -> bool:
    """Return whether every scan will produce the same splits. For small inputs they depend on the available cores."""
    spark = text_df.sparkSession
    full_splits = estimate_size_bytes(text_df) // spark._jconf.filesMaxPartitionBytes()
    return full_splits >= STABLE_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line on commas into a ``fields`` array, which is null for blank lines."""
    return lines_df.select(
        "line_id", "line", evaluate_once(comma_fields(col("line"))).alias("fields")
    )


def validate_lines(
    lines_df: DataFrame, reason: Column, strict: bool, *parsed_cols: Column | str
) -> DataFrame:
    """Build a parser's output from ``reason`` and ``parsed_cols``. If ``strict``, an invalid line fails the job."""
    if strict:
        error = raise_error(
            format_string("rejected line %d (%s): %s", "line_id", reason, "line")
        )
        reason = when(reason.isNotNull(), error).otherwise(reason)
    validated_df = lines_df.select(
        "line_id", "line", evaluate_once(reason).alias("reason"), *parsed_cols
    )
    return validated_df.withColumn("line", when(col("reason").isNotNull(), col("line")))


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_id``, ``line`` and ``reason`` for the lines that failed validation."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )
