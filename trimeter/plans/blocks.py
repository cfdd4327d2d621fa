"""Shuffle-based fallbacks for when every row needs the whole of a model that is too large to broadcast."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from trimeter.plans.scratch import materialize
from trimeter.plans.shipping import ship_package
from trimeter.plans.skew import skew_aware_join, join_summary, row_salt
from trimeter.plans.summaries import max_broadcast_rows
from trimeter.settings import ROWS_PER_SALT_BUCKET

# The block size is about the broadcast limit divided by this: 1 MB by default.
BLOCKS_PER_BROADCAST = 32

# While streaming the model, a task buffers about this many values times ROWS_PER_SALT_BUCKET: 32 MB by default.
VALUES_PER_SLICE_ROW = 400


def join_in_blocks(
    df: DataFrame, model: DataFrame, keys: Sequence[str], array_length: int = 0
) -> DataFrame:
    """Join each row to every ``block`` of the model rows with the same ``keys``. ``keys`` may be empty.

    A block is a bounded array of structs, or null if it is empty, so a row can be compared with the whole block
    without exploding it. ``array_length`` is the number of array elements in each model row.
    """
    rows_per_block = max(
        max_broadcast_rows(model, array_length) // BLOCKS_PER_BROADCAST, 1
    )
    max_group_size = model.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    n_blocks = math.ceil(max_group_size / rows_per_block)
    bucketed_model = model.withColumn(
        "_block", pmod(row_salt(model), n_blocks).cast("int")
    )
    blocks = bucketed_model.groupBy(*keys, "_block").agg(
        collect_list(struct(*model.drop(*keys).columns)).alias("block")
    )

    def replicate_per_block(table: DataFrame) -> DataFrame:
        return table.withColumn("_block", explode(sequence(lit(0), lit(n_blocks - 1))))

    key_counts = replicate_per_block(df.groupBy(*keys).count())
    joined_df = skew_aware_join(
        replicate_per_block(df),
        materialize(blocks, "blocks"),
        [*keys, "_block"],
        "left",
        key_counts,
    )
    return joined_df.drop("_block")


def apply_kernel_in_blocks(
    df: DataFrame,
    model: DataFrame,
    keys: Sequence[str],
    order_col: str,
    array_length: int,
    kernel: Callable[[pa.RecordBatch, Iterator[pa.Table]], list[pa.Array]],
    added_schema: StructType,
) -> DataFrame:
    """Append the ``added_schema`` columns that ``kernel`` computes from the model rows with the same ``keys``.

    ``df`` is shuffled once, into parts of bounded size. Each kernel call holds one part and streams its own copy of the
    model block by block, sorted by ``order_col``. ``array_length`` is the number of array elements in each ``df`` row.
    """
    rows_per_part = max(
        VALUES_PER_SLICE_ROW
        * ROWS_PER_SALT_BUCKET.of(df.sparkSession)
        // (len(df.columns) + array_length),
        1,
    )
    group_key = (struct(*keys) if keys else lit(0)).alias("group")
    key_counts = materialize(
        df.groupBy(group_key)
        .count()
        .withColumn("number", monotonically_increasing_id()),
        "groups",
    )
    n_parts = ceil(col("count") / rows_per_part)
    salted_df = df.select(
        group_key, struct(*df.columns).alias("row"), row_salt(df).alias("salt")
    )
    salted_df = join_summary(salted_df, key_counts, ["group"], "count")
    salted_df = salted_df.select("number", pmod("salt", n_parts).alias("part"), "row")
    replicated_model = join_summary(
        model.select(group_key, struct(*model.columns).alias("entry")),
        key_counts,
        ["group"],
        "count",
    )
    replicated_model = replicated_model.select(
        "number", explode(sequence(lit(0), n_parts - 1)).alias("part"), "entry"
    )
    output_cols = df.columns + added_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, part_batches in groupby(
            chain.from_iterable(map(_split_batch_by_part, batches)), _get_part_key
        ):
            buffered_rows = []
            for current_batch in part_batches:
                buffered_rows.append(current_batch["row"].drop_null())
                if current_batch["row"].null_count:
                    break
            part = pa.RecordBatch.from_struct_array(pa.concat_arrays(buffered_rows))
            model_blocks = (
                batch["entry"].drop_null()
                for batch in chain([current_batch], part_batches)
            )
            result_arrays = kernel(
                part,
                (
                    pa.Table.from_struct_array(block)
                    for block in model_blocks
                    if len(block)
                ),
            )
            yield pa.record_batch([*part.columns, *result_arrays], output_cols)

    ship_package(df.sparkSession)
    combined_df = salted_df.unionByName(
        replicated_model, allowMissingColumns=True
    ).repartition("number", "part")
    sorted_df = combined_df.sortWithinPartitions(
        "number", "part", isnull("row"), col("entry")[order_col]
    )
    return sorted_df.mapInArrow(
        process_partition, StructType([*df.schema, *added_schema])
    )


def _split_batch_by_part(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    key_changes = np.diff(batch["number"].to_numpy(), prepend=-1) | np.diff(
        batch["part"].to_numpy(), prepend=-1
    )
    return [
        batch[start:end]
        for start, end in pairwise(
            [*np.flatnonzero(key_changes).tolist(), batch.num_rows]
        )
    ]


def _get_part_key(run: pa.RecordBatch) -> tuple[int, int]:
    return run["number"][0].as_py(), run["part"][0].as_py()
