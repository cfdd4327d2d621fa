"""Write a corpus as size-balanced shards, clustered for file skipping on language, source and length.

Documents are sorted along a Hilbert curve over their metadata and range-partitioned into equal byte sizes. Unlike a
lexicographic sort, this narrows the range of every dimension in every file. A large shard is split into several files,
each written by its own task, and a manifest records the min/max of each dimension per file.

Within a curve cell, documents are ordered by hashes of their text and id. A skewed source or duplicate group, even one
with a third of all rows, is therefore split like any other range, and identical texts with equal metadata are adjacent.
"""

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from trimeter.arguments import require_path, require_positive
from trimeter.llm.corpus import (
    column_named,
    all_columns,
    unique_column_name,
    sanitize_text,
)
from trimeter.llm.hilbert import BITS_PER_DIMENSION, Grid, require_valid_grid
from trimeter.plans.partitions import fixed_partitions_for
from trimeter.plans.ranking import weighted_cuts
from trimeter.plans.scratch import working_tables
from trimeter.plans.shipping import ship_package
from trimeter.sinks.files import list_dir
from trimeter.sinks.tables import read_table_metadata, save_table

# A document's size is the UTF-8 byte length of its text plus this many bytes for its id.
ID_BYTES = 8

BYTES_PER_FILE = 256 << 20

# Cap the file count because the file list is collected and broadcast. At the cap, files get larger instead.
MAX_FILES = 1 << 18

METADATA_COLUMNS = ("lang", "source")

_TIE_BREAKERS = ["content", "id", "origin"]

# Maps a dimension name to inclusive (lower, upper) bounds. Either bound may be None.
Ranges = Mapping[str, tuple[object, object]]


def document_size() -> Column:
    """Return the document size in bytes, treating null text as empty."""
    return octet_length(sanitize_text()).cast("long") + ID_BYTES


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    by: Sequence[str] = METADATA_COLUMNS,
    bits: int = BITS_PER_DIMENSION,
    bytes_per_file: int = BYTES_PER_FILE,
) -> "Shards":
    """Write all rows and columns to a new ``folder``, clustered by the ``by`` columns and ``document_size``.

    A shard's size differs from the mean by at most the largest document, so small inputs can leave some shards empty.
    For this bound, rows count as one document only if they share an input partition, cell, text and id. Null texts, ids
    and metadata are preserved, as are duplicate rows. The texts are scanned twice and shuffled once.
    """
    require_path(folder=folder)
    require_positive(n_shards=n_shards, bytes_per_file=bytes_per_file)
    require_valid_grid(len(by) + 1, bits)
    if n_shards > MAX_FILES:
        raise ValueError(f"n_shards must be at most {MAX_FILES}, got {n_shards!r}")
    spark = docs.sparkSession
    if list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    metadata = _metadata(docs, by)
    tie_breakers = xxhash64(sanitize_text()), xxhash64("doc_id"), spark_partition_id()
    annotated = docs.select(struct(*all_columns(docs)), metadata, *tie_breakers).toDF(
        "row", "metadata", *_TIE_BREAKERS
    )
    *_, size = dimensions = [
        F.col("metadata")[name] for name in annotated.schema["metadata"].dataType.names
    ]
    with working_tables(spark) as store:
        metadata_df = store(annotated.drop("row"))
        curve_index = Grid.fit(metadata_df, dimensions, size, bits).curve_index(
            dimensions
        )
        sort_key = struct(curve_index.alias("curve"), *_TIE_BREAKERS).alias("key")
        n_files = max(
            (metadata_df.agg(F.sum(size)).first()[0] or 0) / bytes_per_file,
            fixed_partitions_for(docs),
        )
        n_parts = min(math.ceil(n_files / n_shards), MAX_FILES // n_shards)
        boundaries = weighted_cuts(
            metadata_df.select(sort_key, "metadata"),
            F.col("key"),
            size,
            n_shards * n_parts,
        )

    shard_col, part_col = (unique_column_name(docs, name) for name in ("shard", "part"))
    assigned = annotated.select("row", sort_key).withColumn(
        "file", _file_index_for_key(F.col("key"), boundaries)
    )
    partitioned = assigned.repartitionById(n_shards * n_parts, "file").selectExpr(
        "row",
        "key",
        f"file div {n_parts} AS {shard_col}",
        f"file % {n_parts} AS {part_col}",
    )
    sorted_df = partitioned.sortWithinPartitions(shard_col, part_col, "key").select(
        "row.*", shard_col, part_col
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(
        shard_col, part_col
    ).parquet(f"{folder}/documents")
    stored_docs = spark.read.schema(docs.schema).parquet(
        f"{folder}/documents", recursiveFileLookup=True
    )
    save_table(
        _build_manifest(stored_docs, metadata),
        f"{folder}/manifest",
        [docs.schema.json(), json.dumps(list(by))],
    )
    return Shards(spark, folder)


class Shards:
    """Reader for a folder written by a successful ``write_shards`` call.

    ``manifest`` has one row per ``file``, with its ``shard``, ``part``, ``n_rows``, ``size`` and ``first_slot``, and
    the minimum (``low``) and maximum (``high``) of each dimension.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        schema, self._by = map(
            json.loads, read_table_metadata(spark, f"{folder}/manifest")
        )
        self._schema = StructType.fromJson(schema)
        self.manifest = spark.read.parquet(f"{folder}/manifest")

    def files(self, ranges: Ranges | None = None) -> DataFrame:
        """Return the manifest rows for files that may contain documents within ``ranges``."""
        files = self.manifest
        for name, bounds in (ranges or {}).items():
            files = files.filter(
                _overlaps_range(F.col("low")[name], F.col("high")[name], *bounds)
            )
        return files

    def read(
        self, ranges: Ranges | None = None, place_column: str | None = None
    ) -> DataFrame:
        """Read the documents within ``ranges``, e.g. ``{"lang": ("de", "de"), "size": (4096, None)}``.

        Files outside the ranges are skipped, and nulls never match a range. If given, ``place_column`` names a struct
        column to add, with the document's ``shard`` and ``slot`` (its zero-based index in the shard, in curve order).
        """
        files = self.files(ranges)
        paths = [
            f"{self._folder}/documents/{file}"
            for (file,) in files.select("file").collect()
        ]
        docs = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        for name, bounds in (ranges or {}).items():
            value = _metadata(docs, self._by)[name]
            docs = docs.filter(_overlaps_range(value, value, *bounds))
        if place_column is None:
            return docs
        row_index = docs.metadataColumn("_metadata")["row_index"].alias("row_index")
        rows = docs.select(
            struct(*all_columns(docs.drop(place_column))).alias("row"),
            _file(docs),
            row_index,
        )
        position = struct(
            "shard", (F.col("first_slot") + F.col("row_index")).alias("slot")
        )
        return rows.join(broadcast(files), "file").select(
            "row.*", position.alias(place_column)
        )


def _metadata(docs: DataFrame, by: Sequence[str]) -> Column:
    """Build a struct of the clustering dimensions, with the document size as the last field."""
    columns = list(map(column_named, by))
    return struct(
        *columns,
        document_size().alias(unique_column_name(docs.select(*columns), "size")),
    )


def _file_index_for_key(key: Column, boundaries: pa.Table) -> Column:
    """Return the index of the last file that starts at or before ``key``, falling back to the first file."""
    start_keys = _to_sortable_bytes(boundaries["first"].combine_chunks())
    file_indices = boundaries["part"].to_numpy()
    ship_package(SparkSession.active())

    @arrow_udf("int")
    def lookup_file_index(keys: pa.Array) -> pa.Array:
        return pa.array(
            file_indices[
                np.searchsorted(start_keys[1:], _to_sortable_bytes(keys), side="right")
            ]
        )

    return lookup_file_index(key)


def _to_sortable_bytes(keys: pa.StructArray) -> np.ndarray:
    """Encode structs of integers as order-preserving byte strings."""
    fields = (
        np.column_stack([field.to_numpy() for field in keys.flatten()])
        ^ np.iinfo(np.int64).min
    )
    return fields.astype(">i8").view(f"S{8 * fields.shape[1]}").ravel()


def _file(stored_docs: DataFrame) -> Column:
    return substring_index(
        stored_docs.metadataColumn("_metadata")["file_path"], "/", -3
    ).alias("file")


def _build_manifest(stored_docs: DataFrame, metadata: Column) -> DataFrame:
    rows = stored_docs.select(_file(stored_docs), metadata.alias("metadata"))
    dimensions = {
        name: F.col("metadata")[name] for name in rows.schema["metadata"].dataType.names
    }
    *_, size = dimensions.values()
    aggs = {"low": F.min, "high": F.max}
    bounds = (
        struct(
            *(aggs[stat](col).alias(name) for name, col in dimensions.items())
        ).alias(stat)
        for stat in aggs
    )
    file_stats = rows.groupBy("file").agg(
        count("*").alias("n_rows"), F.sum(size).alias("size"), *bounds
    )
    partition_values = regexp_extract_all("file", lit("=([0-9]+)/")).cast("array<int>")
    manifest = file_stats.withColumns(
        {"shard": partition_values[0], "part": partition_values[1]}
    )
    return manifest.withColumn(
        "first_slot",
        expr("sum(n_rows) OVER (PARTITION BY shard ORDER BY part) - n_rows"),
    )


def _overlaps_range(
    low: Column, high: Column, lower_bound: object, upper_bound: object
) -> Column:
    meets_lower_bound = (
        isnotnull(high) if lower_bound is None else high >= lit(lower_bound)
    )
    return (
        meets_lower_bound
        if upper_bound is None
        else meets_lower_bound & (low <= lit(upper_bound))
    )
