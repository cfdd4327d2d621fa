"""Shared helpers for reading document tables and joining operator decisions back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.sieve import split_by_bloom_filter
from trimeter.plans.skew import find_hot_keys, salted_join


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to the form all operators expect: valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_cols``, repartitioning small inputs for parallelism."""
    return repartition_small_input(
        docs_df.select(
            col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
        ),
        "doc_id",
    )


def row_key(*extra_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a ``content`` hash, so that ids may be null or duplicated.

    The hash covers the text and ``extra_cols``. Rows with the same key are interchangeable.
    """
    extra_json = [to_json(struct(*extra_cols))] if extra_cols else []
    content_hash = xxhash64(coalesce("text", lit("")), *extra_json)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join documents, each wrapped in the struct ``row``, to their decision columns, which are null if unmatched.

    ``decisions_df`` is a materialized table with one row per ``key`` (a ``row_key(*extra_cols)``) and the ``count`` of
    documents with that key. It grows with the corpus, so it is never broadcast.
    """
    joined_df, unmatched_df = split_by_decisions(docs_df, decisions_df, *extra_cols)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the two halves of ``join_decisions``: the joined rows, and the rows ruled out by the Bloom filter.

    Only the joined rows are shuffled. Hot keys are salted to spread duplicate rows across tasks.
    """
    keyed_df = docs_df.select(
        row_key(*extra_cols).alias("key"), struct(*all_columns(docs_df)).alias("row")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, decisions_df.select("key")
    )
    hot_keys = find_hot_keys(decisions_df.select("key", "count"), ["key"], "count")
    return (
        salted_join(candidates_df, decisions_df, ["key"], "left", hot_keys),
        unmatched_df,
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")


def all_columns(df: DataFrame) -> list[Column]:
    """Return quoted references to all columns of ``df``."""
    return list(map(column_named, df.columns))
