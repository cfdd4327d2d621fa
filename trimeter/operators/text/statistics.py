"""Vocabulary size and word length statistics for a corpus and its subsets.

Average word length is measured in UTF-16 code units over distinct words, so it is not weighted by frequency.
``avg_word_length`` is truncated to an integer; ``avg_word_length_exact`` is not. Both are null if there are no words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from trimeter.arguments import require_positive
from trimeter.functions.binding import evaluate_struct_once, let
from trimeter.functions.dates import utc_day
from trimeter.functions.numbers import integer_divide
from trimeter.functions.text import tally, utf16_length, words
from trimeter.operators.text.counts import (
    Splitter,
    count_words_per_document,
    explode_words,
    word_count,
)
from trimeter.plans.ranking import top_n_per_group
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import outer_join_summaries


def document_count(docs: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count all rows as ``n_documents``, including those without text."""
    return docs.groupBy(*group_cols).agg(count("*").alias("n_documents"))


def vocabulary_aggregates() -> list[Column]:
    """Return aggregates for ``n_distinct_words`` and both average lengths, over a table with one row per ``word``."""
    n_words = count("word")
    total_length = F.sum(utf16_length("word"))
    return [
        n_words.alias("n_distinct_words"),
        integer_divide(total_length, n_words).alias("avg_word_length"),
        try_divide(total_length, n_words).alias("avg_word_length_exact"),
    ]


def distinct_word_count(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return the exact vocabulary size."""
    return (
        word_count(docs, split).agg(*vocabulary_aggregates()).select("n_distinct_words")
    )


def average_word_length(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return the mean length of the distinct words, both truncated and exact."""
    return (
        word_count(docs, split).agg(*vocabulary_aggregates()).drop("n_distinct_words")
    )


def corpus_summary(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return one row with the document count, vocabulary size and average word length."""
    return outer_join_summaries(
        document_count(docs), word_count(docs, split).agg(*vocabulary_aggregates())
    )


def corpus_summary_by(
    docs: DataFrame, group_col: str, split: Splitter = words
) -> DataFrame:
    """Summarize each value of ``group_col``, including null. ``n_exclusive_words`` counts words unique to the group."""
    counts = (
        explode_words(docs, group_col, split=split)
        .groupBy(group_col, "word")
        .agg(count("*").alias("n"))
    )
    # Each word has one row per group here regardless of its frequency, so frequent words do not skew the window.
    with_group_counts = counts.withColumn(
        "n_groups", count("*").over(Window.partitionBy("word"))
    )
    vocabulary_stats = with_group_counts.groupBy(group_col).agg(
        F.sum("n").alias("n_words"),
        count("*").alias("n_distinct_words"),
        count_if(col("n_groups") == 1).alias("n_exclusive_words"),
        integer_divide(F.sum(utf16_length("word")), count("*")).alias(
            "avg_word_length"
        ),
    )
    summary = outer_join_summaries(
        document_count(docs, group_col), vocabulary_stats, keys=[group_col]
    )
    return summary.fillna(0, ["n_words", "n_distinct_words", "n_exclusive_words"])


def word_length_distribution(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Count the distinct words and their occurrences for each ``word_length``."""
    by_length = word_count(docs, split).groupBy(
        utf16_length("word").alias("word_length")
    )
    return by_length.agg(
        count("*").alias("n_distinct_words"), F.sum("n").alias("n_occurrences")
    )


def document_word_stats(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return each document's word statistics and ``top_word`` (lowest word on ties). Requires no shuffle."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)

    def compute_stats(counts: Column) -> Column:
        n_distinct = size(counts).cast("long")
        lengths = transform(counts["word"], lambda word: utf16_length(word))
        top_index = array_position(counts["n"], array_max(counts["n"])).cast("int") - 1
        return struct(
            sum_array(counts["n"]).alias("n_words"),
            n_distinct.alias("n_distinct_words"),
            integer_divide(sum_array(lengths), n_distinct).alias("avg_word_length"),
            get(counts, top_index)["word"].alias("top_word"),
        )

    return docs.select(
        "doc_id", evaluate_struct_once(let(tally(split(col("text"))), compute_stats))
    )


def top_words_by(
    docs: DataFrame, group_col: str, limit: int, split: Splitter = words
) -> DataFrame:
    """Return the most frequent words of each group, including null, with their ``share`` and document frequency."""
    require_positive(limit=limit)
    doc_word_counts = count_words_per_document(docs, group_col, split=split)
    by_word = doc_word_counts.groupBy(group_col, "word")
    counts = checkpoint(
        by_word.agg(F.sum("n").alias("n"), count("*").alias("n_documents"))
    )
    top_words = top_n_per_group(counts, [group_col], [desc("n"), "word"], limit)
    totals = counts.groupBy(col(group_col).alias("_group")).agg(
        F.sum("n").alias("_total")
    )
    return top_words.join(totals, col(group_col).eqNullSafe(col("_group"))).select(
        group_col,
        "rank",
        "word",
        "n",
        "n_documents",
        (col("n") / col("_total")).alias("share"),
    )


def vocabulary_growth(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Return the new word count, cumulative vocabulary size and mean word length per UTC day of ``arrived_at``."""
    dated_docs = docs.withColumn("day", utc_day("arrived_at"))
    first_seen_df = (
        explode_words(dated_docs, "day", split=split)
        .groupBy("word")
        .agg(F.min("day").alias("day"))
    )
    new_words_df = first_seen_df.groupBy("day").agg(
        count("*").alias("n_new_words"), F.sum(utf16_length("word")).alias("length")
    )
    daily_df = outer_join_summaries(
        document_count(dated_docs, "day"), new_words_df, keys=["day"]
    ).fillna(0, ["n_new_words"])
    # There is one row per calendar day, so the unpartitioned window stays small.
    cumulative_window = Window.orderBy("day")
    vocabulary_size = F.sum("n_new_words").over(cumulative_window)
    return daily_df.select(
        "day",
        "n_documents",
        "n_new_words",
        vocabulary_size.alias("vocabulary_size"),
        try_divide(F.sum("length").over(cumulative_window), vocabulary_size).alias(
            "avg_word_length_exact"
        ),
    )
