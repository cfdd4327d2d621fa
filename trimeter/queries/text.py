"""Queries on the tables ``doc_lines`` (one-line documents) and ``documents`` (multi-line texts)."""

from pyspark.sql import DataFrame, SparkSession

from trimeter.functions.text import whitespace_words
from trimeter.incremental.loads import apply_monthly_loads
from trimeter.incremental.words import WordCounts
from trimeter.jobs.corpus_summary import run_corpus_summary_job
from trimeter.jobs.ingest import load_documents
from trimeter.operators.text import counts, overlap, separation, sketches, statistics
from trimeter.plans.partitions import repartition_small_input
from trimeter.queries.inputs import NUM_PARTITIONS, resolve_output_dir, replay_as_stream
from trimeter.sources.tables import load_table, table_path
from trimeter.streaming.words import StreamingWordCount

NUM_BUCKETS = 4


def _load_documents(
    spark: SparkSession, data_dir: str, table: str = "doc_lines"
) -> DataFrame:
    return repartition_small_input(load_table(spark, data_dir, table), "doc_id")


def corpus_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the document count, vocabulary size and average word length of the one-line documents."""
    input_path = table_path(data_dir, "doc_lines")
    return run_corpus_summary_job(
        spark, NUM_PARTITIONS, input_path, resolve_output_dir(spark, output)
    ).result


def read_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load multi-line texts into a table with one document per line."""
    return load_documents(
        spark, table_path(data_dir, "documents"), resolve_output_dir(spark, output)
    )


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents."""
    return statistics.document_count(load_table(spark, data_dir, "doc_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into words with their positions."""
    return counts.tokenize(_load_documents(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in each document."""
    return counts.term_frequencies(_load_documents(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return counts.word_count(_load_documents(spark, data_dir))


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using a two-stage aggregation over four hash-based salt buckets."""
    return counts.word_count_salted(_load_documents(spark, data_dir), NUM_BUCKETS)


def word_count_random_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by pre-aggregating per-document counts in four random groups."""
    return counts.word_count_random_groups(
        _load_documents(spark, data_dir), NUM_BUCKETS
    )


def word_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by pre-aggregating within each partition."""
    return counts.word_count_by_partition(_load_documents(spark, data_dir))


def word_count_with_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count along with its four partial counts."""
    return counts.word_count_with_partials(
        _load_documents(spark, data_dir), NUM_BUCKETS
    )


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct words."""
    return statistics.distinct_word_count(_load_documents(spark, data_dir))


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of the distinct words."""
    return statistics.average_word_length(_load_documents(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count, vocabulary size and average word length of the whitespace-tokenized multi-line texts."""
    return statistics.corpus_summary(
        _load_documents(spark, data_dir, "documents"), whitespace_words
    )


def corpus_summary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the multi-line texts by language."""
    return statistics.corpus_summary_by(
        _load_documents(spark, data_dir, "documents"), "lang", whitespace_words
    )


def top_words_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words in each feed."""
    return statistics.top_words_by(_load_documents(spark, data_dir), "feed", limit=20)


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total occurrences by word length."""
    return statistics.word_length_distribution(_load_documents(spark, data_dir))


def document_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics for each document, including its most frequent word."""
    return statistics.document_word_stats(_load_documents(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size and average word length by day."""
    return statistics.vocabulary_growth(_load_documents(spark, data_dir))


def feed_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's silhouette score, which measures how distinct its vocabulary is from the other feeds'."""
    return separation.vocabulary_silhouette(_load_documents(spark, data_dir), "feed")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative vocabulary size."""
    return sketches.approx_vocabulary_size(_load_documents(spark, data_dir))


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared and exclusive words for each pair of feeds."""
    overlap_df = overlap.approx_vocabulary_overlap(
        _load_documents(spark, data_dir), "feed"
    )
    return overlap_df.toDF(
        "feed", "other_feed", "shared_words", "only_feed_words", "only_other_words"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all word occurrences."""
    return sketches.approx_frequent_words(
        _load_documents(spark, data_dir), min_share=0.001
    )


def merge_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the word count table in monthly batches."""
    table = WordCounts(spark, resolve_output_dir(spark, output))
    return apply_monthly_loads(
        table, load_table(spark, data_dir, "doc_lines"), "arrived_at"
    )


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain word counts and the corpus summary from a stream of documents."""
    return replay_as_stream(
        StreamingWordCount(spark, resolve_output_dir(spark, output)),
        data_dir,
        "doc_lines",
    )
