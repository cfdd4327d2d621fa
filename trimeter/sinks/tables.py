"""Parquet tables with exactly-once loads that do not require a table format on the classpath."""

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trimeter.arguments import require_path
from trimeter.sinks.files import (
    list_dir,
    read_bytes,
    rename,
    resolve_hadoop_path,
    write_lines,
)

logger = logging.getLogger(__name__)

# Marker file identifying a directory written by save_table.
METADATA_FILE = "_SAVED"


class Commit(NamedTuple):
    """The commit that applied ``load``. Its directory covers commits ``first`` through ``number``."""

    number: int
    first: int
    load: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.first:08d}.{self.load}.{self.attempt}"

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, first, load_id, attempt = name.split(".")
        return cls(int(number), int(first), load_id, attempt)


class StoredTable:
    """A table updated through atomic commits, each identified by the ID of the load it applies.

    A commit writes a new directory, then an empty marker in ``_commits``. A partial write has no marker
    and is never read, and a load that already has a marker is skipped. Nothing is ever deleted:
    cleaning up ``obsolete_folders()`` is left to the owner's retention policy.

    An instance sees its own commits and those made before it was opened. Concurrent writers are not supported.
    """

    MARKERS = "_commits"

    def __init__(self, spark: SparkSession, path: str):
        require_path(path=path)
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = f"{self.path}/{self.MARKERS}"
        self._commits = [Commit.named(name) for name in list_dir(spark, self._markers)]
        self._schema: StructType | None = None
        if any(
            commit.number != expected
            for expected, commit in enumerate(self._commits, 1)
        ):
            raise RuntimeError(
                f"the markers in {self._markers} have a gap, or come from two writers at once"
            )

    @property
    def loads(self) -> list[str]:
        """The IDs of the applied loads, in commit order."""
        return [commit.load for commit in self._commits]

    def folders(self, since: int = 1) -> list[str]:
        """Return the active Parquet directories from commit number ``since`` onward, newest first."""
        paths, number = [], len(self._commits)
        while number >= since:
            commit = self._commits[number - 1]
            paths.append(f"{self.path}/{commit.name}")
            number = commit.first - 1
        return paths

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded commits, which can be deleted once no reader uses them."""
        return sorted(
            {f"{self.path}/{commit.name}" for commit in self._commits}
            - set(self.folders())
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._read(self.folders())

    def read_newest(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._read(self.folders()[:1])

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` to the table, unless ``load_id`` has already been applied."""
        self._commit(df, load_id, first=len(self._commits) + 1)

    def replace(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the table, unless ``load_id`` has already been applied. ``df`` may derive from ``read()``."""
        self._commit(df, load_id, first=1)

    def _commit(
        self, df: DataFrame, load_id: str, first: int, **layout_options: object
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
            raise ValueError(
                f"a load's name may hold only letters, digits, '-' and '_', got {load_id!r}"
            )
        if load_id in self.loads:
            logger.info("%s already has load %s", self.path, load_id)
            return
        commit = Commit(len(self._commits) + 1, first, load_id, uuid.uuid4().hex[:8])
        schema = self._write(df, f"{self.path}/{commit.name}", **layout_options)
        write_lines(self.spark, f"{self._markers}/{commit.name}", [])
        self._commits.append(commit)
        self._schema = schema
        logger.info("%s took load %s", self.path, load_id)

    def _write(self, df: DataFrame, path: str) -> StructType:
        df.write.parquet(path)
        return df.schema

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths, recursiveFileLookup=True)


class MergedTable(StoredTable):
    """A versioned, merge-on-read table with one row per key.

    ``combine`` reduces rows with the same key to one row of the same schema. It must give the same result
    regardless of how the rows are grouped for partial aggregation.

    Rewriting the whole table on every load would make the total cost quadratic. Instead, tiered compaction
    merges every ``fan_in`` directories that cover the same number of loads, so each row is rewritten a
    logarithmic number of times. ``read`` merges the few remaining directories.
    """

    MARKERS = "_merged_commits"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {fan_in!r}")
        super().__init__(spark, path)
        self._combine = combine
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        return (
            self.read_unmerged()
            if len(self.folders()) == 1
            else self._combine(self.read_unmerged())
        )

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows, which may have duplicate keys. Avoids a shuffle if the caller aggregates anyway."""
        return super().read()

    def read_including(self, changes_df: DataFrame, load_id: str) -> DataFrame:
        """Return ``read_unmerged`` including ``changes_df`` exactly once, whether or not ``load_id`` is committed."""
        if load_id in self.loads:
            return self.read_unmerged()
        return (
            self.read_unmerged().unionByName(changes_df) if self.loads else changes_df
        )

    def merge(
        self, changes_df: DataFrame, load_id: str, **layout_options: object
    ) -> None:
        """Upsert ``changes_df`` into the table, unless ``load_id`` has already been applied.

        ``layout_options`` are passed to ``_write``, for subclasses that control their file layout.
        """
        number, span = len(self._commits) + 1, 1
        while number % (span * self._fan_in) == 0:
            span *= self._fan_in
        first = number - span + 1
        if span > 1:
            changes_df = self._read(self.folders(since=first)).unionByName(changes_df)
        self._commit(changes_df, load_id, first, **layout_options)

    def _write(self, df: DataFrame, path: str) -> StructType:
        return super()._write(self._combine(df), path)


def save_table(
    df: DataFrame,
    path: str,
    metadata: Iterable[str] = (),
    file_format: str = "parquet",
    **write_options: object,
) -> DataFrame:
    """Save ``df`` as a plain table at ``path`` along with its ``metadata`` lines, and return the saved table.

    Data is written to a hidden staging directory and renamed when complete, so a failed write leaves the previous
    version in place. Nothing is deleted: that version moves to a sibling ``_<name>.superseded-*`` directory, which
    Spark's readers ignore. Raises ``FileExistsError`` if ``path`` exists and was not written by this function.
    """
    require_path(path=path)
    spark, (parent, slash, name) = df.sparkSession, path.rstrip("/").rpartition("/")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    path_exists = file_system.exists(hadoop_path)
    if path_exists and METADATA_FILE not in list_dir(spark, path):
        raise FileExistsError(
            f"{path} exists, and is not a table that was saved by this library"
        )
    staging_dir, backup_dir = (
        f"{parent}{slash}_{name}.{state}-{uuid.uuid4().hex[:8]}"
        for state in ("draft", "superseded")
    )
    df.write.save(staging_dir, file_format, **write_options)
    write_lines(spark, f"{staging_dir}/{METADATA_FILE}", metadata)
    if path_exists:
        rename(spark, path, backup_dir)
    rename(spark, staging_dir, path)
    return spark.read.load(path, file_format, df.schema)


def read_table_metadata(spark: SparkSession, path: str) -> list[str]:
    """Return the metadata lines saved with a table."""
    return read_bytes(spark, f"{path}/{METADATA_FILE}").decode().splitlines()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet table or the latest version of a plain ``StoredTable``."""
    names = list_dir(spark, path)
    if MergedTable.MARKERS in names:
        raise ValueError(
            f"{path} holds loads that are merged on reading; read it through the class that maintains it"
        )
    return (
        spark.read.parquet(path)
        if names and StoredTable.MARKERS not in names
        else StoredTable(spark, path).read()
    )
