"""Jobs that ingest raw text into typed tables. Each returns the table it wrote; rerunning overwrites that table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trimeter.arguments import require_path
from trimeter.plans.scratch import working_tables
from trimeter.sinks.tables import save_table
from trimeter.sources.documents import read_file_lines
from trimeter.sources.lines import read_lines, get_rejected_lines
from trimeter.sources.points import accepted_points, parse_point_lines
from trimeter.sources.ratings import accepted_ratings, parse_rating_lines


def quarantine(parsed: DataFrame, output: str) -> DataFrame:
    """Write the lines rejected by a parser, with their rejection reasons, to the ``rejected`` table in ``output``."""
    require_path(output=output)
    return save_table(
        get_rejected_lines(parsed).hint("rebalance"), f"{output}/rejected"
    )


def check_ratings(
    spark: SparkSession, path: str, output: str, file_format: str | None = None
) -> DataFrame:
    """Validate rating lines without loading them, and return the quarantined lines."""
    return quarantine(
        parse_rating_lines(read_lines(spark, path, file_format=file_format)), output
    )


def check_clustering(
    spark: SparkSession,
    path: str,
    k: int,
    output: str,
    dimension: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Validate clustering lines without loading them, and return the quarantined lines."""
    return quarantine(
        parse_point_lines(
            read_lines(spark, path, file_format=file_format), k, dimension
        ),
        output,
    )


def load_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    strict: bool = False,
    file_format: str | None = None,
) -> DataFrame:
    """Write the ``ratings`` table to ``output``. Invalid lines are quarantined, or fail the job if ``strict``."""
    parsed = parse_rating_lines(
        read_lines(spark, path, file_format=file_format), strict
    )
    return _write_table_and_quarantine(parsed, accepted_ratings, output, "ratings")


def load_clustering(
    spark: SparkSession,
    path: str,
    k: int,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
    file_format: str | None = None,
) -> DataFrame:
    """Write the ``points`` table to ``output``. Invalid lines are quarantined, or fail the job if ``strict``."""
    parsed = parse_point_lines(
        read_lines(spark, path, file_format=file_format), k, dimension, strict
    )
    return _write_table_and_quarantine(parsed, accepted_points, output, "points")


def load_documents(
    spark: SparkSession, path: str, output: str, file_format: str | None = None
) -> DataFrame:
    """Write the ``documents`` table to ``output``, with one row per line of each input file."""
    require_path(output=output)
    return save_table(read_file_lines(spark, path, file_format), f"{output}/documents")


def _write_table_and_quarantine(
    parsed: DataFrame,
    filter_valid: Callable[[DataFrame], DataFrame],
    output: str,
    table_name: str,
) -> DataFrame:
    """Write both the rejected and the valid rows, materializing ``parsed`` so the input is parsed only once."""
    require_path(output=output)
    with working_tables(parsed.sparkSession) as materialize:
        materialized = materialize(parsed)
        quarantine(materialized, output)
        return save_table(filter_valid(materialized), f"{output}/{table_name}")
