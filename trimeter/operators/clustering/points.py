"""Filtering and validation of input points, with the feature dimension stored in column metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, size, when

from trimeter.arguments import require_positive
from trimeter.functions.conditions import all_not_null
from trimeter.functions.vectors import is_valid_vector

DIMENSION_METADATA_KEY = "dimension"


def as_features(vector: Column | str, dimension: int) -> Column:
    """Cast a validated vector to a ``features`` column of doubles, with the dimension in its metadata."""
    column = col(vector) if isinstance(vector, str) else vector
    return column.cast("array<double>").alias(
        "features", metadata={DIMENSION_METADATA_KEY: dimension}
    )


def get_feature_dimension(points: DataFrame) -> int:
    """Read the dimension from the ``features`` metadata, which a function in this module must already have set."""
    return points.schema["features"].metadata[DIMENSION_METADATA_KEY]


def usable_points(df: DataFrame, dimension: int) -> DataFrame:
    """Return the rows, labelled or not, whose ``features`` hold exactly ``dimension`` finite numbers."""
    require_positive(dimension=dimension)
    return _with_features(
        df.filter(is_valid_vector("features", dimension)), col("features"), dimension
    )


def validate_points(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Drop rows with null ``features``, and fail the job if a vector has the wrong length or a non-finite entry.

    ``dimension`` defaults to the length of the first vector. The output of ``usable_points`` is returned unchanged.
    """
    if DIMENSION_METADATA_KEY in df.schema["features"].metadata and dimension in (
        None,
        get_feature_dimension(df),
    ):
        return df
    non_null = df.filter(col("features").isNotNull())
    if dimension is None:
        first_row = non_null.select(size("features")).first()
        dimension = max(first_row[0], 1) if first_row else 1
    error = raise_error(
        f"every vector must be {dimension} finite numbers; usable_points() skips the others"
    )
    validated = when(is_valid_vector("features", dimension), col("features")).otherwise(
        error
    )
    return _with_features(non_null, validated, dimension)


def select_cluster_members(
    df: DataFrame, by: Sequence[str] = (), dimension: int | None = None
) -> DataFrame:
    """Return the ``by`` columns, id, label and features of the validated points that belong to a cluster."""
    points = validate_points(df, dimension).select(
        *by, "point_id", "cluster_id", "features"
    )
    return points.filter(all_not_null(*by, "cluster_id"))


def _with_features(df: DataFrame, vector: Column, dimension: int) -> DataFrame:
    return df.select(
        *(
            as_features(vector, dimension) if name == "features" else name
            for name in df.columns
        )
    )
