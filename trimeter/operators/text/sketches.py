"""Approximate corpus statistics from fixed-size sketches, which avoid shuffling individual words."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from trimeter.functions.dates import utc_month
from trimeter.functions.text import words
from trimeter.operators.text.counts import Splitter, explode_words

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Sketches from this many tasks are combined in an intermediate merge before the final one.
TASKS_PER_MERGE = 512

# A frequent-items sketch tracking m words has an error of at most 3.5/m of the corpus size. With m set to this
# multiple of 1/min_share, the error is less than a tenth of the smallest count of interest.
TRACKED_PER_FREQUENT_WORD = 40
MAX_RELATIVE_ERROR = 0.1


def approx_vocabulary_size(docs: DataFrame, split: Splitter = words) -> DataFrame:
    """Estimate the monthly and cumulative distinct word counts for each UTC month of ``arrived_at``."""
    dated_docs = with_merge_group(
        docs.select("text", utc_month("arrived_at").alias("month"))
    )
    tokens = dated_docs.select(
        "month",
        "merge_group",
        posexplode_outer(split(col("text"))).alias("index", "word"),
    )
    # Hash the words first because the sketch would skip the empty string.
    word_hash = when(col("word").isNotNull(), xxhash64("word"))
    partial_sketches = tokens.groupBy("month", "merge_group").agg(
        count_if(zeroifnull("index") == 0).alias("n_documents"),
        hll_sketch_agg(word_hash, HLL_LOG_REGISTERS).alias("sketch"),
    )
    monthly_df = partial_sketches.groupBy("month").agg(
        F.sum("n_documents").alias("n_documents"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # There is one row per calendar month, so the unpartitioned window stays small.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_df.select(
        "month",
        "n_documents",
        hll_sketch_estimate("sketch").alias("month_words"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_words"),
    )


def approx_frequent_words(
    docs: DataFrame, min_share: float = 0.001, split: Splitter = words
) -> DataFrame:
    """Return every word with at least ``min_share`` of the corpus, with ``n_estimate`` and the exact ``total_words``.

    The estimation error is less than a tenth of ``min_share`` of the corpus, so a word with less than
    0.8 times that share is never reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share!r}")
    max_tracked = lit(math.ceil(TRACKED_PER_FREQUENT_WORD / min_share))
    max_reported = lit(math.ceil(1 / (min_share * (1 - 2 * MAX_RELATIVE_ERROR))))
    tokens = explode_words(
        with_merge_group(docs.select("text")), "merge_group", split=split
    )
    partial_sketches = tokens.groupBy("merge_group").agg(
        count("*").alias("n"),
        call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
            "sketch"
        ),
    )
    combined_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # Use a grouped aggregate so that a corpus without words yields no rows: Spark cannot combine zero sketches.
    merged_df = partial_sketches.groupBy(col("n") > 0).agg(
        call_function("approx_top_k_estimate", combined_sketch, max_reported).alias(
            "top"
        ),
        F.sum("n").alias("total_words"),
    )
    top_words = merged_df.select(inline("top"), "total_words")
    frequent_words = top_words.filter(
        col("count") >= col("total_words") * min_share * (1 - MAX_RELATIVE_ERROR)
    )
    return frequent_words.toDF("word", "n_estimate", "total_words")


def with_merge_group(docs: DataFrame) -> DataFrame:
    """Add ``merge_group`` for a two-stage aggregation, so that no single task has to merge every sketch."""
    return docs.withColumn("merge_group", floor(spark_partition_id() / TASKS_PER_MERGE))
