"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small number of lines, such as a report, to a single UTF-8 file."""
    write_bytes(spark, path, "".join(f"{line}\n" for line in lines).encode())


def read_bytes(spark: SparkSession, path: str, limit: int = 2**31 - 1) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, raising ``OSError`` if ``new_path`` already exists or the rename fails."""
    file_system, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
