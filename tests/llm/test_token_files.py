import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    thorough_settings,
    unpack_token_ids,
)
from tests.support import assert_same_rows, collect_rows
from trimeter.llm import queries
from trimeter.llm.patched_blocks import BLOCK, block_sizes, decode_blocks, encode_blocks
from trimeter.llm.token_files import TokenFile, read_token_files, write_token_files
from trimeter.settings import temporarily

values = (
    st.sampled_from([0, 1, 255, 256, 2**32 - 1])
    | st.integers(0, 2**32 - 1)
    | st.integers(1000, 1010)
)


@thorough_settings
@given(
    st.lists(st.tuples(values, st.sampled_from([1, 3, 200])), min_size=1),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip_in_bulk_and_individually(runs, percentile):
    original = np.repeat(*zip(*runs)).astype("<u4")
    index, data = encode_blocks(original, percentile)
    assert decode_blocks(index, data)[: len(original)].tolist() == original.tolist()
    last_block = original[(len(index) - 1) * BLOCK :]
    assert (
        decode_blocks(index[-1:], data[index["start"][-1] :])[
            : len(last_block)
        ].tolist()
        == last_block.tolist()
    )


def test_outliers_are_patched_without_increasing_bit_width():
    original = (5000 + np.arange(BLOCK) % 8).astype("<u4")
    original[[3, 200]] = 5000 + 2**18
    index, data = encode_blocks(original, 90)
    assert index.tolist() == [(0, 5000, 3, 2, 2)]
    assert len(data) == block_sizes(index)[0] == 3 * BLOCK // 8 + 2 * 3


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, word_bpe, tmp_path
):
    output_dir = str(tmp_path / "with space")
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    multi_file_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporarily(spark, multi_file_conf | {"spark.sql.shuffle.partitions": 2}):
        manifest = (
            write_token_files(docs, output_dir, word_bpe, end_id=2, tokens_per_file=400)
            .orderBy("start")
            .collect()
        )
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "with space/tokens-00000-000000000000-lost.pfor").write_bytes(
        b"half a file"
    )

    actual = sorted(
        collect_rows(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    assert len(manifest) > 2 and [row[0] for row in actual] == [
        -3,
        1,
        4,
        5,
        6,
        7,
        7,
        7,
        2**40,
        None,
    ]
    assert [row[1] for row in actual] == np.cumsum(
        [0] + [row[2] for row in actual[:-1]]
    ).tolist()
    expected = [
        (doc_id, reference_token_ids(word_bpe, text) + [2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(doc_id, unpack_token_ids(ids)) for doc_id, _, _, ids in actual], expected
    )

    with TokenFile(f"{output_dir}/{manifest[0].file}") as file:
        assert (
            file.ids(250, 300).tolist()
            == unpack_token_ids(b"".join(row[3] for row in actual))[250:300]
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(f"{output_dir}/tokens-00000-000000000000-lost.pfor")
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, word_bpe, end_id=2)


def test_duplicate_rows_are_distributed_across_tasks(spark, word_bpe, tmp_path):
    docs = spark.range(0, 400, numPartitions=4).selectExpr(
        "if(id % 100 = 0, id, 150) AS doc_id", "'the same' AS text"
    )
    with temporarily(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 4},
    ):
        manifest = write_token_files(docs, str(tmp_path), word_bpe, end_id=2).collect()
    assert max(entry.n_documents for entry in manifest) <= 210
    tokens_per_doc = len(reference_token_ids(word_bpe, "the same")) + 1
    doc_ids = sorted(doc_id for doc_id, _ in collect_rows(docs))
    offsets_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert_same_rows(
        offsets_df,
        [
            (doc_id, position * tokens_per_doc)
            for position, doc_id in enumerate(doc_ids)
        ],
    )


def test_empty_input_writes_no_token_files(spark, word_bpe, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), word_bpe, end_id=2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_report_matches_sequential_tokenization(spark, sample_dir, word_bpe):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        collect_rows(queries.read_corpus_table(spark, sample_dir))
    ):
        ids = np.array(reference_token_ids(word_bpe, text) + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_report(spark, sample_dir), expected)
