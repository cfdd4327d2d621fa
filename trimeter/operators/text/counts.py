"""Word counts per document and per corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from trimeter.arguments import require_positive
from trimeter.functions.text import tally, words

Splitter = Callable[[Column], Column]


def explode_words(
    docs: DataFrame, *keep_cols: Column | str, split: Splitter = words
) -> DataFrame:
    """Return one row per occurrence of a ``word``, with the ``keep_cols`` of its document."""
    return docs.select(*keep_cols, explode(split(col("text"))).alias("word"))


def count_words_per_document(
    docs: DataFrame, *keep_cols: Column | str, split: Splitter = words
) -> DataFrame:
    """Return one row per document and distinct ``word``, with its count ``n`` and the document's ``keep_cols``."""
    return docs.select(*keep_cols, inline(tally(split(col("text")))))


def tokenize(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return every ``word`` of every document with its 1-based ``position``."""
    tokens = docs.select(
        "doc_id", posexplode(split(col("text"))).alias("index", "word")
    )
    return tokens.select("doc_id", (col("index") + 1).alias("position"), "word")


def term_frequencies(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return the count ``n`` of each word within each document. Requires no shuffle."""
    return count_words_per_document(docs, "doc_id", split=split)


def word_count(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return the count ``n`` of each word in the corpus.

    Spark aggregates map-side first, so even the most frequent word is shuffled only once per task. The
    variants below return the same result, but let the caller choose an explicit partial aggregation.
    """
    return explode_words(docs, split=split).groupBy("word").agg(count("*").alias("n"))


def word_count_salted(
    docs: DataFrame, buckets: int, split: Splitter = words
) -> DataFrame:
    """Compute ``word_count`` from ``buckets`` partial counts, salted by a hash of document and word."""
    return _add_up(_salted_counts(docs, buckets, split))


def word_count_random_groups(
    docs: DataFrame, buckets: int, seed: int = 42, split: Splitter = words
) -> DataFrame:
    """Compute ``word_count`` by pre-aggregating per-document counts in ``buckets`` random groups.

    Groups come from a seeded hash rather than ``rand``, so a retried task assigns each row to the same group.
    """
    require_positive(buckets=buckets)
    bucket = pmod(xxhash64(lit(seed), "doc_id", "word"), buckets).alias("bucket")
    return _add_up(
        term_frequencies(docs, split).groupBy(bucket, "word").agg(F.sum("n").alias("n"))
    )


def word_count_by_partition(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Compute ``word_count`` from one partial count per input partition, which is Spark's default plan."""
    return word_count(docs, split)


def word_count_with_partials(
    docs: DataFrame, buckets: int, split: Splitter = words
) -> DataFrame:
    """Compute ``word_count_salted`` and include each word's ``partial_counts``, which sum to ``n``."""
    partial_counts = _salted_counts(docs, buckets, split)
    totals = partial_counts.groupBy("word").agg(
        F.sum("n").alias("n"),
        map_from_entries(collect_list(struct("bucket", "n"))).alias("by_bucket"),
    )
    dense_counts = transform(
        sequence(lit(0), lit(buckets - 1)), lambda b: zeroifnull(col("by_bucket")[b])
    )
    return totals.select("word", "n", dense_counts.alias("partial_counts"))


def _salted_counts(docs: DataFrame, buckets: int, split: Splitter) -> DataFrame:
    require_positive(buckets=buckets)
    bucket = pmod(xxhash64("doc_id", "word"), buckets).cast("int").alias("bucket")
    return (
        explode_words(docs, "doc_id", split=split)
        .groupBy(bucket, "word")
        .agg(count("*").alias("n"))
    )


def _add_up(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
