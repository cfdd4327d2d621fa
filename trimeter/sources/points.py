"""Reading and parsing of clustering files: headerless lines of ``x1,...,xd,label``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    desc,
    get,
    size,
    transform,
    when,
)

from trimeter.arguments import require_positive
from trimeter.functions.binding import evaluate_once
from trimeter.functions.numbers import INTEGER_PATTERN, parse_decimal
from trimeter.functions.text import comma_fields
from trimeter.functions.vectors import MAX_UNROLLED_DIMENSION, all_finite
from trimeter.operators.clustering.points import as_features
from trimeter.sources.lines import validate_lines, read_lines, split_fields


def read_clustering(
    spark: SparkSession,
    path: str,
    k: int | None = None,
    dimension: int | None = None,
    strict: bool = True,
    file_format: str | None = None,
) -> DataFrame:
    """Read points from text files or a table of lines. Invalid lines fail the job, or are skipped if not ``strict``."""
    return accepted_points(
        parse_point_lines(
            read_lines(spark, path, file_format=file_format), k, dimension, strict
        )
    )


def parse_point_lines(
    lines_df: DataFrame,
    k: int | None = None,
    dimension: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse each line into ``features`` and ``cluster_id``, or set its rejection ``reason``.

    Labels must be in 0..k-1; without ``k``, any 32-bit integer is valid. If ``dimension`` is omitted, the most
    common one is inferred, at the cost of an extra pass. The reason is the first match among ``blank``,
    ``field_count``, ``bad_coordinate``, ``bad_label`` and ``label_range``.
    """
    if k is not None:
        require_positive(k=k)
    if dimension is None:
        dimension = infer_dimension(lines_df)
    require_positive(dimension=dimension)

    fields = col("fields")
    if dimension <= MAX_UNROLLED_DIMENSION:
        coordinates = array(
            *(parse_decimal(get(fields, index)) for index in range(dimension))
        )
    else:
        coordinates = transform(F.slice(fields, 1, dimension), parse_decimal)
    label_text = get(fields, dimension)
    label = label_text.try_cast("int")
    in_range = (
        label.isNotNull() if k is None else label.between(0, k - 1).eqNullSafe(True)
    )
    reason = (
        when(fields.isNull(), "blank")
        .when(size(fields) != dimension + 1, "field_count")
        .when(~all_finite("coordinates"), "bad_coordinate")
        .when(~label_text.rlike(INTEGER_PATTERN), "bad_label")
        .when(~in_range, "label_range")
    )
    coordinates_df = split_fields(lines_df).withColumn(
        "coordinates", evaluate_once(coordinates)
    )
    return validate_lines(
        coordinates_df,
        reason,
        strict,
        as_features("coordinates", dimension),
        label.alias("cluster_id"),
    )


def accepted_points(parsed: DataFrame) -> DataFrame:
    """Return ``point_id`` (the line ID), ``features`` and ``cluster_id`` for each valid line."""
    return parsed.filter(col("reason").isNull()).select(
        col("line_id").alias("point_id"), "features", "cluster_id"
    )


def infer_dimension(lines_df: DataFrame) -> int:
    """Return the most common coordinate count, so that a header or malformed line cannot determine the dimension."""
    counts_df = lines_df.groupBy(
        (array_size(comma_fields(col("line"))) - 1).alias("dimension")
    ).count()
    most_common = (
        counts_df.filter(col("dimension") > 0)
        .orderBy(desc("count"), "dimension")
        .first()
    )
    return most_common["dimension"] if most_common else 1


def format_point_lines(points_df: DataFrame) -> DataFrame:
    """Serialize points to a ``line`` column that round-trips to exactly the same coordinates and labels."""
    return points_df.select(
        concat_ws(",", col("features").cast("array<string>"), "cluster_id").alias(
            "line"
        )
    )
