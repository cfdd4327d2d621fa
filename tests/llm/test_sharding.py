"""Sharding tests. The documents and their metadata are synthetic."""

import math
import random
import zlib
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.llm import queries
from trimeter.llm.hilbert import Grid, hilbert_index
from trimeter.llm.sharding import Shards, write_shards


def document_size(text: str | None) -> int:
    return len((text or "").encode()) + 8


def assert_balanced_and_gapless(
    assignments: list[tuple[int, int, int]], n_shards: int
) -> None:
    """Assert that shard sizes are balanced and slots are contiguous, given each document's (shard, slot, size)."""
    mean_shard_size = sum(row[2] for row in assignments) / n_shards
    max_doc_size = max(row[2] for row in assignments)
    assert {row[0] for row in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = sorted(row[1:] for row in assignments if row[0] == shard)
        assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(sum(size for _, size in shard_rows) - mean_shard_size) <= max_doc_size
        )


def reference_partition_id(value, weights: list[tuple], n_partitions: int) -> int:
    """Return the range partition containing the midpoint of the value's weight, given all (value, weight) pairs."""
    weight_below, value_weight = (
        sum(weight for other, weight in weights if predicate(other))
        for predicate in (value.__gt__, value.__eq__)
    )
    return (
        (2 * weight_below + value_weight)
        * n_partitions
        // (2 * sum(weight for _, weight in weights))
    )


def generate_varied_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(6)
    sources = ["hot"] * 8 + [f"site{i:02d}" for i in range(16)]
    return [
        (doc_id, "é" * rng.randrange(300), rng.choice("abcd"), rng.choice(sources))
        for doc_id in range(n_rows)
    ]


def test_hilbert_index_matches_known_values():
    x, y = np.array(list(product(range(4), repeat=2))).T
    assert hilbert_index([x, y], 2).reshape(4, 4).tolist() == [
        [0, 3, 4, 5],
        [1, 2, 7, 6],
        [14, 13, 8, 9],
        [15, 12, 11, 10],
    ]


@pytest.mark.parametrize("n_dimensions, bits", [(1, 5), (2, 1), (2, 6), (3, 4), (5, 2)])
def test_hilbert_curve_is_bijective_continuous_and_preserves_locality(
    n_dimensions, bits
):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    path = cells[np.argsort(index)]
    assert (
        sorted(index) == list(range(len(cells)))
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )
    for level in range(bits):
        assert (
            np.ptp(
                (path >> level).reshape(-1, 1 << level * n_dimensions, n_dimensions),
                axis=1,
            ).max()
            == 0
        )


@pytest.mark.parametrize(
    "kind, ascending",
    [
        ("string", ["", "Z", "￮", "😀"]),
        ("double", [-math.inf, 0.5, math.inf, math.nan]),
        ("date", [date(year, 1, 1) for year in (1900, 1970, 2000, 2025)]),
    ],
)
def test_grid_axis_preserves_sort_order_across_data_types(spark, kind, ascending):
    df = create_df(
        spark, list(enumerate([None, *ascending])), f"place int, value {kind}"
    )
    curve_index = Grid.fit(df, [col("value")], lit(1), bits=3).curve_index(
        [col("value")]
    )
    assert_same_rows(df.select("place", curve_index), list(enumerate([0, 1, 3, 5, 7])))


def test_shards_match_range_partitioning_by_hilbert_index(spark, tmp_path):
    rows = generate_varied_rows(300)
    shards = write_shards(
        documents(spark, rows), str(tmp_path), 5, bits=4, bytes_per_file=7000
    )
    actual = sorted(
        collect_rows(shards.read(place_column="place").select("place.*", "doc_id"))
    )

    points = [(lang, source, document_size(text)) for _, text, lang, source in rows]
    sizes = [size for *_, size in points]
    cells = [
        [reference_partition_id(value, list(zip(axis, sizes)), 16) for value in axis]
        for axis in zip(*points)
    ]
    curve_indices = hilbert_index(cells, 4)[[doc_id for *_, doc_id in actual]].tolist()
    position_weights = [
        (position, sizes[doc_id]) for position, (*_, doc_id) in enumerate(actual)
    ]
    assert (
        curve_indices == sorted(curve_indices)
        and len(actual) == len(rows)
        and shards.manifest.count() == 15
    )
    assert [shard for shard, *_ in actual] == [
        reference_partition_id(position, position_weights, 5)
        for position in range(len(rows))
    ]
    assert_balanced_and_gapless(
        [(shard, slot, sizes[doc_id]) for shard, slot, doc_id in actual], 5
    )


def test_range_filter_on_any_dimension_prunes_most_files_without_losing_rows(
    spark, tmp_path
):
    rows = generate_varied_rows(6000)
    write_shards(documents(spark, rows), str(tmp_path), 96)
    shards = Shards(spark, str(tmp_path))
    range_filters = {
        "lang": ("c", "c"),
        "source": ("site14", None),
        "size": (None, 150),
    }
    assert all(
        shards.files({name: bounds}).count() < 48
        for name, bounds in range_filters.items()
    )
    result_df = shards.read(range_filters)
    expected = [
        (doc_id,)
        for doc_id, text, lang, source in rows
        if lang == "c" and source >= "site14" and document_size(text) <= 150
    ]
    assert_same_rows(result_df.select("doc_id"), expected)
    assert expected and len(result_df.inputFiles()) < 8
    assert shards.read({"lang": ("x", None)}, place_column="place").collect() == []


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, None, None, None)], clashing=True)
    docs = docs.withColumns(
        {
            name: lit(0)
            for name in ("shard", "file", "metadata", "_metadata", "row_index")
        }
    )
    result_df = write_shards(
        docs, f"{tmp_path}/a b", 3, by=["lang", "size", "a.b"]
    ).read(place_column="where")
    assert result_df.columns == [*docs.columns, "where"]
    assert_same_rows(result_df.drop("where"), docs)
    assert_balanced_and_gapless(
        [
            (*row[:2], document_size(row[2]))
            for row in collect_rows(result_df.select("where.*", "text"))
        ],
        3,
    )


def test_duplicate_texts_and_rows_are_sharded_evenly(spark, tmp_path):
    docs = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "'same' AS text"
    )
    row_counts = [
        n_rows
        for (n_rows,) in collect_rows(
            write_shards(docs, str(tmp_path), 8, by=[]).manifest.select("n_rows")
        )
    ]
    assert row_counts == pytest.approx([800] * 8, abs=50)


def test_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path), 4)
        .read(place_column="place")
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), str(tmp_path), 4)


def test_shard_report_includes_every_document(spark, medium_dir):
    report_df = queries.shard_report(spark, medium_dir)
    docs = collect_rows(queries.read_corpus_table(spark, medium_dir))
    expected = [
        (doc_id, document_size(text), zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text, *_ in docs
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)
    assert_balanced_and_gapless(
        collect_rows(report_df.select("shard", "slot", "size")), queries.N_SHARDS
    )
