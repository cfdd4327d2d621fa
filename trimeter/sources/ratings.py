"""Rating files: headerless lines of ``product,user,rating,time``, several records to a line if need be."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from trimeter.functions.binding import evaluate_once
from trimeter.functions.numbers import parse_decimal
from trimeter.functions.vectors import all_finite
from trimeter.sources.lines import validate_lines, read_lines, split_fields

FIELDS_PER_RECORD = 4


def read_ratings(
    spark: SparkSession, path: str, strict: bool = True, file_format: str | None = None
) -> DataFrame:
    """Read ratings from text files or a table of lines. Invalid lines fail the job, or are skipped if not ``strict``."""
    return accepted_ratings(
        parse_rating_lines(read_lines(spark, path, file_format=file_format), strict)
    )


def parse_rating_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into ``records``, or set the ``reason`` for rejecting the whole line. Supports streaming input.

    IDs are kept verbatim. The time field is ignored and is optional in a line's last record. The reasons are
    ``blank`` (no fields), ``short_record`` (truncated before the rating) and ``bad_rating`` (not a finite number).
    """
    fields = col("fields")
    n_fields = array_size(fields)

    def parse_record(start: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("record_no"),
            get(fields, start).alias("product_id"),
            get(fields, start + 1).alias("user_id"),
            parse_decimal(get(fields, start + 2)).alias("rating"),
        )

    records = transform(
        sequence(lit(0), n_fields - 1, lit(FIELDS_PER_RECORD)), parse_record
    )
    reason = (
        when(fields.isNull(), "blank")
        .when((n_fields % FIELDS_PER_RECORD).isin(1, 2), "short_record")
        .when(~all_finite("records.rating"), "bad_rating")
    )
    return validate_lines(
        split_fields(lines_df).withColumn("records", evaluate_once(records)),
        reason,
        strict,
        "records",
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Explode valid lines into one row per record: ``line_id``, 1-based ``record_no``, product, user and rating."""
    return parsed.filter(col("reason").isNull()).select("line_id", inline("records"))
