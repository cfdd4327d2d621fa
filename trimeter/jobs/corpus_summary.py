"""Job that reports the document count, distinct word count and average word length of a corpus."""

from pyspark.sql import SparkSession

from trimeter.arguments import require_path, require_positive
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.text.statistics import corpus_summary
from trimeter.sinks.tables import save_table
from trimeter.sources.documents import read_documents

# One format string per report line.
REPORT_TEMPLATE = (
    "Number of documents = {n_documents}",
    "Number of distinct words in the documents = {n_distinct_words}",
    "Average word length = {avg_word_length}",
)


def run_corpus_summary_job(
    spark: SparkSession,
    partitions: int,
    path: str,
    output: str,
    file_format: str | None = None,
) -> Outcome:
    """Summarize the corpus at ``path``, reading one document per line into at least ``partitions`` partitions."""
    require_path(path=path, output=output)
    require_positive(partitions=partitions)
    summary = save_table(
        corpus_summary(read_documents(spark, path, partitions, file_format)),
        f"{output}/summary",
    )
    return write_report(summary, render_report(REPORT_TEMPLATE, summary), output)
