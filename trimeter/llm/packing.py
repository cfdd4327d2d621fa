"""Pack documents into training sequences with minimal truncation and padding (Ding et al., ICML 2024).

``split_into_pieces`` tokenizes documents, ``pack_pieces`` assigns each piece to a sequence, and ``assemble_sequences``
concatenates the pieces.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from trimeter.arguments import require_positive
from trimeter.llm.batches import map_partitions, sizes_to_offsets, per_worker, to_binary
from trimeter.llm.best_fit import place_runs
from trimeter.llm.corpus import select_texts, unique_column_name
from trimeter.llm.tokens import LibraryEncoder, validate_token_id
from trimeter.llm.vocabulary import read_tokenizer
from trimeter.plans.partitions import hint_hash_join_if_fits
from trimeter.plans.ranking import with_global_row_number
from trimeter.plans.scratch import materialize, working_tables

SEQUENCE_CAPACITY = 2048

# Bucket size for the range join between ranks and placement runs. Bucketing avoids hot join keys.
RANKS_PER_BLOCK = 256

# Keep input slices small, since each worker already holds the tokenizer and its word cache in memory.
SLICE_BYTES = 1 << 20


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and binary ``ids``. Only documents longer
    than ``capacity`` are split, and only their first piece may be partial. A null or empty text yields one piece
    containing just the end id. Rows with a null or duplicate id are processed normally. Other columns are ignored.
    """
    require_positive(capacity=capacity)
    validate_token_id(end_id)
    tokenizer_json = read_tokenizer(tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = per_worker(LibraryEncoder, tokenizer_json).encode(
            batch["text"], end_id
        )
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(n_pieces)[doc_idx]
        ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            to_binary(ids, sizes_to_offsets(lengths)),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        select_texts(docs),
        lambda batches: map(split_batch, batches),
        schema,
        SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, n_ranges: int = 8
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using bulk-synchronous best fit over ``n_ranges`` ranges.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an error.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Ties in length are broken
    by ``doc_id`` and ``piece``, so the layout does not depend on the cluster. Sequence ids are not contiguous.
    """
    require_positive(capacity=capacity, n_ranges=n_ranges)
    row_id_col = unique_column_name(pieces, "row")
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized = materialize(with_row_id, "pieces")
    length_error = raise_error(
        lit(f"the length of a piece must be from 1 to {capacity}")
    )
    size = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).otherwise(length_error)
    sizes = materialized.select(row_id_col, "doc_id", "piece", size.alias("size"))
    ranked = with_global_row_number(
        sizes, [desc("size"), "doc_id", "piece", row_id_col]
    )
    with working_tables(pieces.sparkSession) as store:
        runs = place_runs(ranked, capacity, n_ranges, store)
        placements = materialize(
            _assign_placements(ranked.select(row_id_col, "rank"), runs), "layout"
        )
    return materialized.join(hint_hash_join_if_fits(placements), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    # The collected list is bounded: a sequence has at most `capacity` pieces.
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_placements(ranked: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each row's sequence id and offset by range-joining it to the run that contains its rank."""
    runs = runs.withColumnRenamed("rank", "first").withColumn(
        "last", expr("first + n * share - 1")
    )
    blocks = expr(
        f"explode(sequence(first div {RANKS_PER_BLOCK}, last div {RANKS_PER_BLOCK}))"
    )
    join_condition = expr(
        f"rank div {RANKS_PER_BLOCK} = block AND rank BETWEEN first AND last"
    )
    return ranked.join(
        runs.withColumn("block", blocks).hint("merge"), join_condition
    ).selectExpr(
        *ranked.drop("rank").columns,
        "sequence + (rank - first) div share AS sequence_id",
        "offset + (rank - first) % share * size AS offset",
    )
