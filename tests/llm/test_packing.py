import math
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    unpack_token_ids,
)
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries
from trimeter.llm.best_fit import GAP, PLACED, WAITING, Run, sweep_runs
from trimeter.llm.packing import assemble_sequences, split_into_pieces, pack_pieces


def reference_pieces(tokenizer_path: str, rows: list[tuple], capacity: int):
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(tokenizer_path, text) + [0]
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end]


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_sweep_assigns_best_fit_gaps_and_defers_unplaced_pieces():
    gaps = [
        Run(GAP, 9, sequence=100, rank=0, n=1),
        Run(GAP, 6, sequence=200, rank=0, n=1),
        Run(GAP, 5, 300, 0, 1),
    ]
    assert list(
        sweep_runs(
            [*gaps, Run(WAITING, 6, 0, rank=1, n=3)], capacity=20, is_highest=False
        )
    ) == [
        Run(PLACED, 6, sequence=200, rank=1, n=1, share=1, offset=14),
        Run(PLACED, 6, sequence=100, rank=2, n=1, share=1, offset=11),
        Run(WAITING, 6, 0, rank=3, n=1),
        Run(GAP, 3, 100, 0, 1),
        Run(GAP, 5, 300, 0, 1),
    ]


def test_packing_is_as_tight_as_sequential_best_fit_with_skewed_lengths(
    spark, large_scale_plans
):
    rng = random.Random(2)
    lengths = [
        rng.choice([rng.randint(1, 100), rng.randint(20, 40), 34, 1])
        for _ in range(6000)
    ]
    rows = [(i // 2, 0, length, "mine", "mine", -1) for i, length in enumerate(lengths)]
    pieces_df = create_df(
        spark,
        rows,
        "doc_id long, piece int, length int, row string, rank string, offset int",
    )
    packed_df = pack_pieces(pieces_df, 100)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), [row[:-1] for row in rows]
    )
    assert count_gapless_sequences(packed_df, 100) <= 1.001 * sequential_best_fit(
        lengths, 100
    )


def test_edge_case_rows_round_trip_through_sequences(spark, byte_bpe):
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, EDGE_CASE_ROWS, clashing=True), byte_bpe, 0, 128
        ),
        128,
        n_ranges=2,
    )
    sequences = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, _, ids, _, _ in collect_rows(assemble_sequences(packed_df))
    }
    actual = [
        (*row[:4], sequences[row[5]][row[6] : row[6] + row[3]])
        for row in collect_rows(packed_df)
    ]
    assert_same_rows(actual, list(reference_pieces(byte_bpe, EDGE_CASE_ROWS, 128)))
    assert count_gapless_sequences(packed_df, 128) == len(sequences)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, byte_bpe):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), byte_bpe, 0)).collect()
        == []
    )
    with pytest.raises(Exception, match="must be from 1 to 8"):
        pack_pieces(
            create_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length int"
            ),
            8,
        )


def test_query_matches_reference_splits_and_packs_near_optimally(
    spark, sample_dir, byte_bpe
):
    packed_df = queries.sequence_packing_report(spark, sample_dir)
    pieces = list(
        reference_pieces(
            byte_bpe, collect_rows(queries.read_corpus_table(spark, sample_dir)), 2048
        )
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in pieces
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= math.ceil(sum(piece[3] for piece in pieces) / 2048) + 1
    )
