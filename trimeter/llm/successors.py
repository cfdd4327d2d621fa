"""Pair each document with the next one by id in a single shuffle, e.g. to compare consecutive revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lead,
    percentile_approx,
    pmod,
)

from trimeter.llm.corpus import sanitize_text
from trimeter.settings import SHUFFLE_PARTITIONS


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` for every row in id order. The last row wraps around to the first.

    Null texts become empty strings. Ties are broken by text and null ids sort last; rows with the same id share a task.

    Rows are range-partitioned on id quantiles, which are actual ids. The first document of each range is also
    replicated to the end of the previous range, flagged ``is_guest``, to supply ``next_text`` across the boundary.
    """
    n_ranges = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    probabilities = [i / n_ranges for i in range(n_ranges)]
    quantiles = percentile_approx(
        col("doc_id").cast("double"), probabilities, 100 * n_ranges
    )
    bounds = sorted(set(docs.agg(quantiles).first()[0] or [0]))
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        expr(_range_index_sql("doc_id", bounds)).alias("range"),
    )
    # One row per range. Quantiles are computed as doubles and may lose precision, so look up each range's minimum id.
    min_ids = texts.groupBy("range").agg(F.min("doc_id").alias("opener"))
    is_replica = expr(
        "explode(if(doc_id <=> opener, array(false, true), array(false)))"
    )
    target_range = pmod(col("range") - col("is_guest").cast("int"), len(bounds))
    replicated = (
        texts.join(broadcast(min_ids), "range")
        .withColumn("is_guest", is_replica)
        .withColumn("range", target_range)
    )
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy(
            "is_guest", asc_nulls_last("doc_id"), "text"
        )
    )
    paired = replicated.repartitionById(len(bounds), "range").withColumn(
        "next_text", next_text
    )
    return paired.filter("NOT is_guest").select("doc_id", "text", "next_text")


def _range_index_sql(column: str, bounds: list[float], offset: int = 0) -> str:
    """Build a SQL binary search for the index of the last bound that is less than or equal to the column value."""
    if len(bounds) == 1:
        return str(offset)
    mid = len(bounds) // 2
    lower = _range_index_sql(column, bounds[:mid], offset)
    upper = _range_index_sql(column, bounds[mid:], offset + mid)
    return f"if({column} < {bounds[mid]!r}D, {lower}, {upper})"
