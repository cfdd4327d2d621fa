"""Store a tokenized corpus as binary files of patched frame-of-reference (PFOR) blocks, sorted by ``doc_id``.

Each file contains, in order: the data blocks, the block index, the document index and a footer with their sizes.
A Parquet table named ``manifest`` in the same folder lists each file with its global token offset. Every task attempt
writes to unique file names and only successful attempts are recorded in the manifest, so orphaned files from a lost
executor are never read. Executors access the folder through ``pyarrow.fs``: a mounted folder, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from trimeter.arguments import require_path, require_positive
from trimeter.llm.batches import (
    Batches,
    map_partitions,
    sizes_to_offsets,
    per_worker,
    chunk_ranges_by_size,
    to_binary,
)
from trimeter.llm.corpus import sanitize_text
from trimeter.llm.patched_blocks import (
    BLOCK,
    BLOCK_INDEX_DTYPE,
    block_sizes,
    decode_blocks,
    encode_blocks,
)
from trimeter.llm.tokens import LibraryEncoder, validate_token_id
from trimeter.llm.vocabulary import TOKEN_ID_DTYPE, read_tokenizer
from trimeter.plans.scratch import working_tables
from trimeter.sinks.files import list_dir, resolve_hadoop_path

MAGIC = b"PFORIDS1"
DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")]
)
FOOTER_DTYPE = np.dtype(
    [
        ("index_start", "<i8"),
        ("n_blocks", "<i8"),
        ("n_documents", "<i8"),
        ("magic", "S8"),
    ]
)

# Approximate number of token ids that a reader decodes per batch.
TOKENS_PER_READ = 1 << 20

_MANIFEST_SCHEMA = "file string, start long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, write them to a new ``folder`` and return the manifest.

    Each block's bit width is chosen to fit the given ``percentile`` of its values. Files roll over after the batch that
    reaches ``tokens_per_file``, so documents are never split. A null or empty text produces only ``end_id``. Rows with
    duplicate ids are all written, ordered by text hash, and null ids sort last. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    require_path(folder=folder)
    require_positive(tokens_per_file=tokens_per_file)
    validate_token_id(end_id)
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile!r}"
        )
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    if list_dir(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder_uri = _qualify_path(spark, folder)

    def write_partition(batches: Batches) -> Iterator[list]:
        encoder = per_worker(LibraryEncoder, tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for first_batch in batches:
            file_name = f"tokens-{partition_id:05d}-{token_offset:012d}-{uuid.uuid4().hex[:8]}.pfor"
            with _open_output_stream(folder_uri, file_name) as stream:
                writer = _TokenFileWriter(stream, percentile)
                for batch in chain([first_batch], batches):
                    writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            yield [file_name], [partition_id], [token_offset], [writer.n_documents], [
                writer.n_tokens
            ]
            token_offset += writer.n_tokens

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Duplicate rows are interchangeable, so add the input partition id to the key to let a range boundary split them.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    sorted_docs = partitioned.drop("origin").sortWithinPartitions(*sort_keys)
    schema = (
        "file string, range int, start_in_range long, n_documents long, n_tokens long"
    )
    with working_tables(spark) as materialize:
        _with_start_offsets(
            materialize(map_partitions(sorted_docs, write_partition, schema))
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``, with its global token offset (``start``) and its document and token counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    manifest = read_manifest(spark, folder)
    folder_uri = _qualify_path(spark, folder)

    def read_files(batches: Batches) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder_uri}/{entry['file']}") as file:
                for start, end in chunk_ranges_by_size(
                    file.documents["n_tokens"], TOKENS_PER_READ
                ):
                    documents, offsets = (
                        file.documents[start:end],
                        file.offsets[start : end + 1],
                    )
                    ids = to_binary(
                        file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    yield doc_ids, entry["start"] + offsets[:-1], np.diff(offsets), ids

    one_file_per_task = manifest.repartition(max(manifest.count(), 1))
    return map_partitions(
        one_file_per_task,
        read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """A random-access token file reader that does not require Spark. Document ``i`` is ``ids(offsets[i], offsets[i + 1])``."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)
        footer_start = self._file.size() - FOOTER_DTYPE.itemsize
        if (
            footer_start < 0
            or (footer := self._read(footer_start, 1, FOOTER_DTYPE)[0])["magic"]
            != MAGIC
        ):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token file")
        self.blocks = self._read(
            footer["index_start"], footer["n_blocks"], BLOCK_INDEX_DTYPE
        )
        self.documents = self._read(
            footer["index_start"] + self.blocks.nbytes,
            footer["n_documents"],
            DOCUMENT_INDEX_DTYPE,
        )
        self.offsets = sizes_to_offsets(self.documents["n_tokens"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.offsets[-1]:
            raise IndexError(
                f"the file has {self.offsets[-1]} ids, so none from {start} up to {end}"
            )
        index = self.blocks[start // BLOCK : (end - 1) // BLOCK + 1]
        values = decode_blocks(
            index,
            self._read(index["start"][0], block_sizes(index).sum(), np.dtype(np.uint8)),
        )
        return values[start % BLOCK :][: end - start]

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )


class _TokenFileWriter:
    """A streaming writer that flushes blocks as they fill and keeps only the indexes in memory until ``finish``."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_documents = self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._blocks: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
        self._documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT_INDEX_DTYPE))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) // BLOCK * BLOCK])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        footer = np.array(
            [
                (
                    self._stream.tell(),
                    sum(map(len, self._blocks)),
                    self.n_documents,
                    MAGIC,
                )
            ],
            FOOTER_DTYPE,
        )
        for section in [*self._blocks, *self._documents, footer]:
            self._stream.write(section.tobytes())

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            index, data = encode_blocks(ids, self._percentile)
            index["start"] += self._stream.tell()
            self._blocks.append(index)
            self._stream.write(data)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    # One row per shuffle partition, so both the unpartitioned window and the broadcast stay small.
    range_sizes = files.groupBy("range").agg(F.sum("n_tokens").alias("size"))
    range_offsets = range_sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("size")).alias("earlier"),
    )
    start = (col("earlier") + col("start_in_range")).alias("start")
    return (
        files.join(broadcast(range_offsets), "range")
        .select("file", start, "n_documents", "n_tokens")
        .hint("rebalance")
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so executors resolve a path without a scheme the same way Spark does."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if urlparse(uri).scheme in ("", "file"):
        return pa.fs.LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(folder_uri: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder_uri)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{file_name}")
