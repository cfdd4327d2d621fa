"""Order rows by multiple columns using a Hilbert curve over a grid of their quantiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trimeter.arguments import require_positive
from trimeter.plans.concurrency import run_concurrently
from trimeter.plans.ranking import weighted_cuts
from trimeter.plans.shipping import ship_package

BITS_PER_DIMENSION = 8

# Each axis is serialized with every task, so its cell count is capped. The Hilbert index must also fit in a long.
MAX_BITS_PER_DIMENSION = 16
INDEX_BITS = 63


@dataclass(frozen=True)
class Grid:
    """A quantile grid with 2^``bits`` cells per dimension.

    Each axis lists the index (``part``) and lower bound (``first``) of its non-empty cells.
    """

    axes: Sequence[pa.Table]
    bits: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dimensions: Sequence[Column],
        weight: Column,
        bits: int = BITS_PER_DIMENSION,
    ) -> "Grid":
        """Split each dimension at its exact quantiles over all rows, so that skewed data still spans the whole axis.

        Dimensions may be numbers, strings, dates, timestamps or booleans, and their sort order is preserved.
        """
        require_valid_grid(len(dimensions), bits)
        fit_jobs = (
            partial(weighted_cuts, df, dimension, weight, 1 << bits)
            for dimension in dimensions
        )
        return cls(run_concurrently(df.sparkSession, *fit_jobs), bits)

    def curve_index(self, dimensions: Sequence[Column]) -> Column:
        """Return each row's Hilbert index. Nulls map to the lowest cell, and NaN sorts above all numbers."""
        ship_package(SparkSession.active())

        @arrow_udf("long")
        def hilbert_index_udf(*columns: pa.Array) -> pa.Array:
            return pa.array(
                hilbert_index(list(map(_assign_cells, columns, self.axes)), self.bits)
            )

        return hilbert_index_udf(*dimensions)


def require_valid_grid(n_dimensions: int, bits: int) -> None:
    require_positive(dimensions=n_dimensions, bits=bits)
    if bits > MAX_BITS_PER_DIMENSION or n_dimensions * bits > INDEX_BITS:
        raise ValueError(
            f"a grid may have {MAX_BITS_PER_DIMENSION} bits per dimension and {INDEX_BITS} in all, got {bits} each"
        )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell (Skilling, "Programming the Hilbert curve", 2004).

    Cells with consecutive indices are adjacent, so any contiguous index range has a small bounding box.
    """
    axes = [np.array(axis, np.int64) for axis in coordinates]
    # Starting at the coarsest level, rotate and reflect the lower bits to match the curve's orientation in the sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(axes[0]), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _assign_cells(values: pa.Array, axis: pa.Table) -> np.ndarray:
    """Return the cell index of each value.

    A stable sort places each value after the lower bounds of all cells up to its own, which works for any data type.
    """
    n_bounds = axis.num_rows
    order = pc.sort_indices(
        pa.concat_arrays([axis["first"].combine_chunks().cast(values.type), values])
    ).to_numpy()
    n_preceding_bounds = np.empty(len(order), np.int64)
    n_preceding_bounds[order] = np.cumsum(order < n_bounds)
    cells = np.concatenate([[0], axis["part"].to_numpy()])[
        n_preceding_bounds[n_bounds:]
    ]
    return cells * values.is_valid().to_numpy(zero_copy_only=False)
