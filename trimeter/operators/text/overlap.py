"""Set operations on vocabularies using theta sketches (Dasgupta et al., "A Framework for Estimating Stream Expression
Cardinalities", 2016).

A sketch retains the words with the lowest hashes. All sketches use the same hash, so they support intersection and
difference as well as union. They can be persisted and updated incrementally, and are exact if the vocabulary fits.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from trimeter.functions.text import words
from trimeter.operators.text.counts import Splitter, explode_words
from trimeter.operators.text.sketches import with_merge_group
from trimeter.plans.scratch import materialize

# With k hashes, a subset of x words in a union of u is estimated with a standard error of at most sqrt(x u / k). For
# 2^16 hashes, which take 512 KB, that is at most 0.4% of the union.
LOG_HASHES = 16

# Each task compares two blocks of about this many sketches.
SKETCHES_PER_BLOCK = 16


def vocabulary_sketches(
    docs: DataFrame, by: str, log_hashes: int = LOG_HASHES, split: Splitter = words
) -> DataFrame:
    """Build a ``sketch`` for each non-null value of ``by`` whose documents have words. No words are shuffled."""
    grouped_docs = with_merge_group(docs.filter(isnotnull(by)).select(by, "text"))
    # Hash the words first because the sketch would skip the empty string.
    sketch = theta_sketch_agg(xxhash64("word"), log_hashes).alias("sketch")
    partial_sketches = (
        explode_words(grouped_docs, by, "merge_group", split=split)
        .groupBy(by, "merge_group")
        .agg(sketch)
    )
    return union_sketches(partial_sketches, by, log_hashes)


def union_sketches(
    sketches: DataFrame, by: str, log_hashes: int = LOG_HASHES
) -> DataFrame:
    """Merge into one ``sketch`` per value of ``by``, for example to combine stored sketches with a new batch."""
    return sketches.groupBy(by).agg(
        theta_union_agg("sketch", log_hashes).alias("sketch")
    )


def compare_sketches(sketches: DataFrame, by: str) -> DataFrame:
    """Estimate the ``shared``, ``only_own`` and ``only_other`` word counts for each group pair, ``by`` < ``other``.

    Groups are hashed into blocks and each pair of blocks is compared in one task, so no task holds all sketches.
    """
    sketches = materialize(sketches, "vocabulary-sketches")
    n_blocks = max(math.ceil(sketches.count() / SKETCHES_PER_BLOCK), 1)
    row_block = pmod(F.hash(by), n_blocks)
    column_block = explode(sequence(lit(0), lit(n_blocks - 1)))
    left = sketches.select(
        by, "sketch", row_block.alias("row"), column_block.alias("column")
    )
    right = left.toDF("other", "other_sketch", "column", "row")
    pairs = left.join(right.hint("merge"), ["row", "column"]).filter(
        col(by) < col("other")
    )

    def estimate_cardinality(sketch: Column, name: str) -> Column:
        return theta_sketch_estimate(sketch).alias(name)

    return pairs.select(
        by,
        "other",
        estimate_cardinality(theta_intersection("sketch", "other_sketch"), "shared"),
        estimate_cardinality(theta_difference("sketch", "other_sketch"), "only_own"),
        estimate_cardinality(theta_difference("other_sketch", "sketch"), "only_other"),
    )


def approx_vocabulary_overlap(
    docs: DataFrame, by: str, log_hashes: int = LOG_HASHES
) -> DataFrame:
    """Sketch the vocabulary of each document group and compare the groups with ``compare_sketches``."""
    return compare_sketches(vocabulary_sketches(docs, by, log_hashes), by)
