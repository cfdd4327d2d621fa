"""Collocation extraction: find frequent phrases whose parts rarely occur apart, such as names and fixed expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    split,
    struct,
    transform,
)

from trimeter.arguments import require_positive
from trimeter.llm.frequent_phrases import SAMPLE_FRACTION, frequent_phrases
from trimeter.plans.ranking import with_global_row_number
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join, join_summary

MIN_COUNT = 30
MAX_WORDS = 4
TOP_K_PER_LANGUAGE = 2000
ABSORPTION_PERCENT = 80

# The maximum score, reached when a phrase's two parts only ever occur together.
SCORE_SCALE = 1_000_000

_EXACT_DECIMAL_TYPE = "decimal(25, 0)"


def find_collocations(
    docs_df: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = TOP_K_PER_LANGUAGE,
    sample_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return the top ``score_phrases`` rows for each ``lang``, with their ``rank`` and the language's ``n_words``.

    Phrases are ranked by descending score, descending count, and then byte order. Languages with no frequent phrases
    produce no rows. See ``frequent_phrases`` for what is counted and the handling of nulls and duplicate rows.
    """
    require_positive(per_language=per_language)
    counts_df = frequent_phrases(docs_df, min_count, max_words, sample_share)
    # A range-partitioned sort spreads even the largest language across all tasks.
    scored_df = materialize(score_phrases(counts_df), "scored-phrases")
    ranked_df = with_global_row_number(
        scored_df, ["lang", desc("score"), desc("count"), "phrase"]
    )
    lang_stats_df = ranked_df.groupBy("lang").agg(
        F.min("rank").alias("first"), count("*").alias("n_phrases")
    )
    totals_df = counts_df.filter("phrase = ''").select(
        "lang", col("count").alias("n_words")
    )
    joined_df = join_summary(
        ranked_df,
        materialize(lang_stats_df.join(totals_df, "lang"), "languages"),
        ["lang"],
        "n_phrases",
    )
    top_df = joined_df.withColumn("rank", expr("rank - first + 1")).filter(
        col("rank") <= per_language
    )
    return top_df.drop("first", "n_phrases")


def score_phrases(
    counts_df: DataFrame, absorbing_percent: int = ABSORPTION_PERCENT
) -> DataFrame:
    """Give each multi-word phrase from ``frequent_phrases`` the lowest ``score`` among its two-way splits.

    A split's score is the Dice coefficient in integer millionths: twice the phrase's ``count`` divided by the sum of
    its parts' counts, ``left_count`` and ``right_count``. Ties go to the earliest split. A phrase is dropped if a
    longer frequent phrase contains it and has at least ``absorbing_percent`` of its count. All arithmetic is exact.
    """
    require_positive(absorbing_percent=absorbing_percent)
    candidates_df = counts_df.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    subphrases_df = candidates_df.select(
        "lang", explode(_subphrases(col("words"))).alias("phrase"), "count"
    )
    longer_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("count").cast(_EXACT_DECIMAL_TYPE).alias("longer")
    )
    is_absorbed = (
        col("longer") * 100
        >= col("count").cast(_EXACT_DECIMAL_TYPE) * absorbing_percent
    )
    retained_df = candidates_df.join(
        longer_counts_df, ["lang", "phrase"], "left"
    ).filter(~is_absorbed.eqNullSafe(True))

    splits_df = retained_df.withColumn(
        "cut", expr("explode(sequence(1, size(words) - 1))")
    )
    sides = expr(
        "posexplode(array(slice(words, 1, cut), slice(words, cut + 1, size(words)))) AS (side, part)"
    )
    parts_df = splits_df.select(*counts_df.columns, "cut", sides).withColumn(
        "part", array_join("part", " ")
    )
    # Every part of a frequent phrase is itself frequent. Common words appear in many phrases, making them hot keys.
    part_counts_df = skew_aware_join(
        parts_df,
        counts_df.selectExpr("lang", "phrase AS part", "count AS n"),
        ["lang", "part"],
        "inner",
    )
    scored_df = part_counts_df.groupBy(*counts_df.columns, "cut").agg(
        expr(
            f"CAST(count AS {_EXACT_DECIMAL_TYPE}) * {2 * SCORE_SCALE} div sum(CAST(n AS {_EXACT_DECIMAL_TYPE})) AS score"
        ),
        min_by("n", "side").alias("left_count"),
        max_by("n", "side").alias("right_count"),
    )
    min_score_split = F.min(struct("score", "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        scored_df.groupBy(*counts_df.columns)
        .agg(min_score_split)
        .select(*counts_df.columns, "weakest.*")
    )


def _subphrases(words: Column) -> Column:
    """Return all contiguous subphrases of ``words`` with at least two words, excluding the full phrase."""
    positions = sequence(lit(1), F.size(words))

    def subphrases_from(start: Column) -> Column:
        sizes = F.filter(
            positions,
            lambda size: size.between(2, F.size(words) - greatest(start - 1, lit(1))),
        )
        return transform(
            sizes, lambda size: array_join(F.slice(words, start, size), " ")
        )

    return flatten(transform(positions, subphrases_from))
