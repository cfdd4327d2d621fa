"""Storage of intermediate results in the cluster's shared checkpoint directory, where they survive executor loss.

All of an application's tables are written under ``<spark.checkpoint.dir>/trimeter-<application id>``, so a retention
policy can delete that one directory after the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from trimeter.sinks.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trimeter-"))
        checkpoint_dir = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return the running application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/trimeter-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the application's directory."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, preserving the partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which gives Spark accurate size statistics and column pruning."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function for iterative steps, backed by a temporary directory that is deleted on exit.

    Nothing used after the block may depend on the tables it writes.
    """
    working_dir = new_scratch_path(spark, "working")
    table_ids = count()
    try:
        yield lambda rows: _write_and_reload(rows, f"{working_dir}/{next(table_ids)}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, working_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
