"""Run a multi-stage corpus pipeline that resumes after the last completed stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trimeter.arguments import require_path
from trimeter.jobs.outcome import Outcome, write_report
from trimeter.llm.queries import read_corpus_table
from trimeter.sinks.files import list_dir
from trimeter.sinks.tables import (
    METADATA_FILE,
    read_table_metadata,
    read_table,
    save_table,
)
from trimeter.sources.tables import table_path

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str,
    also_read: Sequence[str] = (),
) -> Outcome:
    """Apply the named ``stages`` to the ``documents`` table, save each result under ``output``, and report row counts.

    Each table is committed only once complete, with its input versions as metadata. Later runs reuse it while those
    inputs are unchanged: ``documents`` and the ``also_read`` tables for the first stage, and the previous stage's result
    for the rest. Changes to stage code or to a tokenizer are not detected and require a new ``output``.
    """
    require_path(output=output)
    if len(dict(stages)) < len(stages):
        raise ValueError("every stage needs a name of its own")
    df = read_corpus_table(spark, data_dir)
    sources = [table_path(data_dir, name) for name in ("documents", *also_read)]
    report = [f"Rows in documents = {df.count()}"]
    for name, stage in stages:
        path = f"{output}/{name}"
        source_versions = [_compute_table_version(spark, source) for source in sources]
        if (
            METADATA_FILE in list_dir(spark, path)
            and read_table_metadata(spark, path) == source_versions
        ):
            logger.info("%s is up to date", path)
            df = read_table(spark, path)
        else:
            df = save_table(stage(spark, df, data_dir), path, source_versions)
        sources = [path]
        report.append(f"Rows in {name} = {df.count()}")
    return write_report(df, report, output)


def _compute_table_version(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
