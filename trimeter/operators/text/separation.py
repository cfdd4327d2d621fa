"""Measure how well groups of documents are separated by vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sqrt,
    when,
    zeroifnull,
)

from trimeter.functions.binding import evaluate_once
from trimeter.functions.numbers import ZERO_TOLERANCE
from trimeter.functions.text import tally, words
from trimeter.operators.clustering.silhouette import silhouette_coefficient
from trimeter.operators.text.counts import Splitter
from trimeter.plans.ranking import with_global_row_number
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join
from trimeter.plans.summaries import KeyedSummary

GROUPS_PER_BLOCK = 16


def vocabulary_silhouette(
    docs: DataFrame, group_col: str, split: Splitter = words
) -> DataFrame:
    """Return the exact mean silhouette of each group, treating documents as L2-normalized word-count vectors.

    Documents without a group or without words are ignored. For unit vectors, the mean squared distance
    from x to a group is 2 - 2 x.m, where m is the group's centroid, so each word of a document needs only
    that word's weight in the groups that use it.
    """
    tokenized_docs = docs.filter(col(group_col).isNotNull()).select(
        "doc_id", group_col, split(col("text")).alias("words")
    )
    groups = _index_groups(tokenized_docs, group_col)
    n_groups = groups.table.count()
    terms = _build_unit_vectors(groups.attach(tokenized_docs).drop(group_col))
    dot_products = _dots_with_group_means(
        terms, width=min(max(n_groups, 1), GROUPS_PER_BLOCK)
    )
    is_own_group = col("target") == col("number")
    nearest_dot = zeroifnull(F.max(when(~is_own_group, col("dot"))))
    distances = dot_products.groupBy("doc_id", "number").agg(
        _distance_from_dot(F.max(when(is_own_group, col("dot")))).alias("a"),
        when(lit(n_groups > 1), _distance_from_dot(nearest_dot)).alias("b"),
    )
    scores = distances.groupBy("number").agg(
        avg(silhouette_coefficient(col("a"), col("b"))).alias("silhouette")
    )
    return groups.table.join(scores, "number").drop("number")


def _index_groups(tokenized_docs: DataFrame, group_col: str) -> KeyedSummary:
    """Return the groups that have non-empty documents, with their ``n_documents`` and a 0-based ``number``."""
    group_sizes = (
        tokenized_docs.filter(size("words") > 0)
        .groupBy(group_col)
        .agg(count("*").alias("n_documents"))
    )
    indexed_df = (
        with_global_row_number(group_sizes, [group_col])
        .withColumn("number", col("rank") - 1)
        .drop("rank")
    )
    return KeyedSummary(indexed_df, [group_col], "n_documents")


def _build_unit_vectors(tokenized_docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``word``, with its ``weight`` in the document's unit vector."""
    l2_norm = sqrt(aggregate("counts.n", lit(0.0), lambda acc, n: acc + n * n))
    counts_df = tokenized_docs.withColumn(
        "counts", evaluate_once(tally(col("words")))
    ).withColumn("length", evaluate_once(l2_norm))
    terms = counts_df.select("*", inline("counts"))
    return terms.select(
        *tokenized_docs.drop("words").columns,
        "word",
        (col("n") / col("length")).alias("weight"),
    )


def _dots_with_group_means(terms: DataFrame, width: int) -> DataFrame:
    """Return each document's ``dot`` product with each ``target`` group's centroid. Zero products may be omitted.

    Groups are pivoted into blocks of ``width`` columns, one per group, so one joined row covers a whole block.
    """
    block = floor(col("number") / width)
    slot = col("number") % width
    slots = range(width)
    contribution = col("weight") / col("n_documents")
    mean_weights = [
        F.sum(when(slot == i, contribution).otherwise(0.0)).alias(f"mean{i}")
        for i in slots
    ]
    by_word = terms.groupBy("word", block.alias("block"))
    centroids = materialize(
        by_word.agg(count("*").alias("n_terms"), *mean_weights), "word-weights"
    )
    key_counts = centroids.groupBy("word").agg(F.sum("n_terms").alias("count"))
    return (
        skew_aware_join(
            terms.drop("n_documents"),
            centroids.drop("n_terms"),
            ["word"],
            "inner",
            key_counts,
        )
        .groupBy("doc_id", "number", "block")
        .agg(
            array(*(F.sum(col("weight") * col(f"mean{i}")) for i in slots)).alias(
                "dots"
            )
        )
        .select("doc_id", "number", "block", posexplode("dots").alias("slot", "dot"))
        .withColumn("target", col("block") * width + col("slot"))
    )


def _distance_from_dot(dot: Column) -> Column:
    """Convert a dot product to a squared distance, clamping near-zero values to 0.

    This makes identical groups tie instead of being scored on a ratio of floating-point errors.
    """
    distance = 2 - 2 * dot
    return when(distance < ZERO_TOLERANCE, 0.0).otherwise(distance)
