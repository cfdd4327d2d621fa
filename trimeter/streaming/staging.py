"""Stage a table's files for a streaming file source, which cannot split a file across micro-batches.

If every file fits in a batch, as is the case for large tables, the table is read in place. Otherwise it is copied into
smaller files. A stream cannot change its source, so the choice made on the first replay applies to all later replays.
"""

import math
from urllib.parse import unquote

from pyspark.sql import SparkSession

from trimeter.sinks.files import list_dir, resolve_hadoop_path
from trimeter.sinks.tables import read_table_metadata, save_table

MIN_BATCHES = 3

# Minimum number of files per batch needed to keep batch sizes roughly even.
FILES_PER_BATCH = 2

# Follows the table path in a manifest entry when the table is read in place instead of copied.
_IN_PLACE_MARKER = "in-place"


def target_batch_bytes(table_bytes: int, bytes_per_batch: int) -> int:
    """Return a batch size capped at ``bytes_per_batch`` and small enough to yield at least ``MIN_BATCHES`` batches."""
    # Subtracting 0.5 leaves headroom for slightly uneven file sizes.
    return min(bytes_per_batch, int(table_bytes / (MIN_BATCHES - 0.5)) + 1)


def stage_new_files(
    spark: SparkSession, path: str, schema: str, staging_dir: str, bytes_per_batch: int
) -> str:
    """Stage new Parquet files from ``path`` and return the location to stream from: ``path`` or ``staging_dir``.

    Files not yet recorded in ``staging_dir`` are staged atomically in a new subdirectory. It holds a manifest of their
    paths, sizes and modification times, plus a copy of their rows unless the table is read in place.
    """
    staged_dirs = [name for name in list_dir(spark, staging_dir) if name.isdigit()]
    manifest_entries = [
        line.rsplit(" ", 1)
        for name in staged_dirs
        for line in read_table_metadata(spark, f"{staging_dir}/{name}")
    ]
    staged_versions = dict(manifest_entries)
    in_place_sources = [
        source for source, version in manifest_entries if version == _IN_PLACE_MARKER
    ]
    if in_place_sources and in_place_sources[0] != _qualify_path(spark, path):
        raise ValueError(
            f"this stream reads {in_place_sources[0]} in place, and cannot go on with {path}"
        )
    # Collects one row per file, the same listing Spark keeps to plan a scan. File contents are not read.
    files_df = spark.read.format("binaryFile").load(path)
    listing = files_df.selectExpr(
        "_metadata.file_path", "length", "unix_millis(modificationTime)"
    ).collect()
    current_versions = {file: f"{length}@{mtime}" for file, length, mtime in listing}
    if modified_files := sorted(
        file
        for file, version in current_versions.items()
        if staged_versions.get(file, version) != version
    ):
        raise RuntimeError(
            f"{modified_files[0]} has been rewritten since it was replayed; use a new output folder"
        )

    new_file_sizes = {
        file: length for file, length, _ in listing if file not in staged_versions
    }
    if staged_dirs and not new_file_sizes:
        return path if in_place_sources else staging_dir
    output_dir = f"{staging_dir}/{len(staged_dirs):08d}"
    manifest = [f"{file} {current_versions[file]}" for file in new_file_sizes]
    all_files_fit = max(
        new_file_sizes.values(), default=math.inf
    ) <= target_batch_bytes(sum(new_file_sizes.values()), bytes_per_batch)
    if in_place_sources or (all_files_fit and not staged_dirs):
        save_table(
            spark.read.schema(schema).parquet(),
            output_dir,
            [f"{_qualify_path(spark, path)} {_IN_PLACE_MARKER}", *manifest],
        )
        return path

    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    # Spark needs basePath to discover partition columns when reading individual files.
    reader = spark.read.schema(schema).options(
        **{"basePath": path} if file_system.isDirectory(hadoop_path) else {}
    )
    new_df = reader.parquet(*map(unquote, new_file_sizes))
    n_files = FILES_PER_BATCH * max(
        MIN_BATCHES, math.ceil(sum(new_file_sizes.values()) / bytes_per_batch)
    )
    save_table(
        new_df,
        output_dir,
        manifest,
        maxRecordsPerFile=math.ceil(new_df.count() / n_files),
    )
    return staging_dir


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``: an absolute path with its filesystem scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
