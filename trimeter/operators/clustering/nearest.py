"""Three equivalent strategies for computing each point's ``a``, ``b`` and nearest other centre (its rival).

``Centres.compare`` selects one based on the size of the centres table. ``label`` is the point's own cluster, and
``rival_columns`` maps the columns to return from the rival centre to their output names.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, expr, get, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from trimeter.functions.binding import evaluate_struct_once
from trimeter.operators.clustering import kernels
from trimeter.plans.blocks import apply_kernel_in_blocks

cloudpickle.register_pickle_by_value(kernels)


def measure_by_expression(
    points: DataFrame, label: Column, centres: pa.Table, rival_columns: dict[str, str]
) -> DataFrame:
    """Compute distances to a few centres by inlining them as literals in SQL expressions for Spark to compile."""

    def build_distance_expr(centre: dict) -> Column:
        squares = (
            f"pow(features[{axis}] - double('{x}'), 2)"
            for axis, x in enumerate(centre["centroid"])
        )
        return expr(
            f"double('{centre['weight']}') * ({' + '.join(squares)}) + double('{centre['offset']}')"
        )

    def to_array_literal(column: str) -> Column:
        return lit(centres[column].to_pylist())

    positions = range(1, centres.num_rows + 1)
    distances = {
        f"_d{pos}": build_distance_expr(centre)
        for pos, centre in zip(positions, centres.to_pylist())
    }
    own_cases = " ".join(f"WHEN {pos} THEN _d{pos}" for pos in positions)
    other_distances = ", ".join(
        f"if(_own <=> {pos}, NULL, _d{pos})" for pos in positions
    )
    nearest_cases = " ".join(
        f"WHEN NOT _own <=> {pos} AND _d{pos} = _b THEN {pos - 1}" for pos in positions
    )
    rival_values = [
        get(to_array_literal(column), expr(f"CASE {nearest_cases} END"))
        for column in rival_columns
    ]
    result = struct(expr(f"CASE _own {own_cases} END"), "_b", *rival_values).cast(
        _result_schema(centres, rival_columns)
    )
    return (
        points.withColumns(
            {"_own": array_position(to_array_literal("cluster_id"), label), **distances}
        )
        .withColumn("_b", expr(f"least({other_distances}, NULL)"))
        .select(*points.columns, evaluate_struct_once(result))
    )


def measure_by_matrix_product(
    points: DataFrame,
    label: Column,
    centres: pa.Table,
    rival_columns: dict[str, str],
    dimension: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute distances to centres small enough to broadcast, using NumPy on each Arrow batch without a shuffle."""
    centre_arrays = kernels.CentreArrays(centres, dimension, by)
    centre_details = centres.select(list(rival_columns))

    @arrow_udf(_result_schema(centres, rival_columns))
    def compute_distances(
        features: pa.Array, labels: pa.Array, *keys: pa.Array
    ) -> pa.Array:
        a, b, rival_indices = centre_arrays.compare(features, labels, keys)
        rival_values = [
            column.combine_chunks().take(rival_indices)
            for column in centre_details.columns
        ]
        return pa.StructArray.from_arrays(
            [a, b, *rival_values], ["a", "b", *rival_columns.values()]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it a second time in a pushed-down filter.
    result = compute_distances.asNondeterministic()("features", label, *by)
    return points.withColumn("_found", result).select(*points.columns, "_found.*")


def measure_by_blocks(
    points: DataFrame,
    label: Column,
    centres: DataFrame,
    rival_columns: dict[str, str],
    dimension: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute distances to any number of centres by streaming them in label order for each slice of the points.

    Each block of centres is processed by the same kernel as in ``measure_by_matrix_product``.
    """
    result_schema = _result_schema(
        to_arrow_schema(centres.schema).empty_table(), rival_columns
    )
    result_types = to_arrow_schema(result_schema).types

    def compute_distances(
        batch: pa.RecordBatch, blocks: Iterator[pa.Table]
    ) -> list[pa.Array]:
        a, *best = (pa.nulls(batch.num_rows, data_type) for data_type in result_types)
        for block in blocks:
            centre_arrays = kernels.CentreArrays(block, dimension, ())
            own_distances, b, rival_indices = centre_arrays.compare(
                batch["features"], batch["_own"], ()
            )
            candidates = [
                b,
                *(
                    block[name].combine_chunks().take(rival_indices)
                    for name in rival_columns
                ),
            ]
            is_nearer = pc.coalesce(pc.less(b, best[0]), b.is_valid())
            a, best = pc.coalesce(a, own_distances), [
                pc.if_else(is_nearer, new, old) for new, old in zip(candidates, best)
            ]
        return [a, *best]

    labelled = points.withColumn("_own", label)
    return apply_kernel_in_blocks(
        labelled, centres, by, "cluster_id", dimension, compute_distances, result_schema
    ).drop("_own")


def _result_schema(centres: pa.Table, rival_columns: dict[str, str]) -> StructType:
    rival_fields = {alias: centres[name].type for name, alias in rival_columns.items()}
    return from_arrow_schema(
        pa.schema({"a": pa.float64(), "b": pa.float64(), **rival_fields})
    )
