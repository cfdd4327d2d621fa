"""Pipeline that turns raw documents into packed training sequences using the ``trimeter.llm`` operators.

Each stage takes the Spark session, the output of the previous stage, and the input data directory. All stages except
the last return documents. ``run`` materializes each stage's output as Parquet before the next stage reads it.

Running ``python corpus_pipeline.py DATA_DIR OUTPUT`` persists these outputs and resumes from them if interrupted.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from trimeter.jobs.outcome import Outcome
from trimeter.llm.corpus import unique_column_name
from trimeter.llm.line_dedup import drop_recurring_lines
from trimeter.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from trimeter.llm.quality_classifier import filter_by_grade
from trimeter.llm.quality_rules import drop_outliers, fails_base_rules
from trimeter.llm.queries import (
    BYTE_BPE,
    BYTE_BPE_END_ID,
    GOOD,
    train_quality_model_from_labels,
    read_corpus_table,
    get_tokenizer_path,
)
from trimeter.llm.simhash import drop_near_duplicates
from trimeter.llm.stages import run_stages
from trimeter.plans.scratch import working_tables


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the ``labels`` table.

    Null text is graded as empty text, and duplicate rows get the same grade. If no document is labeled, all are kept.
    """
    return filter_by_grade(
        docs, train_quality_model_from_labels(docs, sf_dir), min_grade=GOOD
    )


def keep_usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty text), repetitive, or outliers in their cohort.

    Cohorts are grouped by language and source, with null treated as a regular value. Duplicate rows get the same result.
    """
    return drop_outliers(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate, deduplicate body text, and drop documents that become too short or repetitive as a result.

    Near duplicates are never partially stripped, since the next stage would then miss them. ``n_chars`` is recomputed
    for rows with removed lines; all other rows are unchanged, including null and empty texts. Identical texts get the
    same result.
    """
    dropped_count_col = unique_column_name(docs, "dropped")
    stripped_df = drop_recurring_lines(
        docs, whole_copies=True, count_column=dropped_count_col
    )
    has_dropped_lines = col(dropped_count_col) > 0
    n_chars = when(has_dropped_lines, length("text")).otherwise(col("n_chars"))
    return (
        stripped_df.filter(~has_dropped_lines | ~fails_base_rules())
        .withColumn("n_chars", n_chars)
        .drop(dropped_count_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. All null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text piece with its token IDs and sequence position. Null text yields only the end token."""
    return pack_pieces(
        split_into_pieces(docs, get_tokenizer_path(BYTE_BPE), BYTE_BPE_END_ID)
    )


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_usual),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result stays valid after the intermediate tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def prepare(spark: SparkSession, data_dir: str, output_dir: str) -> Outcome:
    """Write each stage's table and the final ``sequences`` table to ``output_dir``, reusing up-to-date tables."""
    sequences_stage = "sequences", lambda spark, pieces, data_dir: assemble_sequences(
        pieces
    )
    return run_stages(
        spark, [*STAGES, sequences_stage], data_dir, output_dir, also_read=["labels"]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``prepare`` and print the output row count of each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the Parquet tables documents and labels"
    )
    parser.add_argument(
        "output",
        help="folder for the table of each stage, the sequences and the report",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("trimeter-corpus").getOrCreate()
    print("\n".join(prepare(spark, args.data_dir, args.output).report))


if __name__ == "__main__":
    main()
