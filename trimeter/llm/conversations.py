"""Group conversation turns into rows of bounded size, regardless of conversation length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    struct,
)

from trimeter.arguments import require_positive
from trimeter.llm.corpus import sanitize_text
from trimeter.plans.ranking import with_global_row_number
from trimeter.plans.running import RunningAggregate, running
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join, join_summary

TURNS_PER_PART = 1024

# Each multiple of this size counts as an extra turn, which caps a part at about 8 MB excluding its last turn.
BYTES_PER_TURN = 8192

# Context turns included on each side of a part, and from the start and end of its conversation.
CONTEXT_TURNS = 2

_PART_KEY_COLUMNS = ["conversation", "part"]


def build_conversation_parts(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group ``conv_id``, ``turn``, ``role`` and ``text`` rows into ordered ``roles`` and ``texts`` per conversation.

    Conversations longer than ``turns_per_part`` are split into ``n_parts``. Each ``part`` then covers turns ``first``
    to ``end`` (exclusive) out of ``n_turns``, and ``places`` lists the indices of all its turns, including context.

    Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation. Null turns sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored.
    """
    require_positive(turns_per_part=turns_per_part)
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal in a join.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    fields = [
        isnull("turn").alias("is_last"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ]
    messages_df = turns_df.select(conversation_key, struct(*fields).alias("message"))
    # Cap each turn's weight at one full part so that no part ends up empty.
    size_sql = "octet_length(message.role) + octet_length(message.text)"
    weight = expr(f"least(1 + ({size_sql}) div {BYTES_PER_TURN}, {turns_per_part})")
    lengths_df = messages_df.groupBy("conversation").agg(F.sum(weight).alias("count"))
    oversized_df = materialize(
        lengths_df.filter(col("count") > turns_per_part), "long-conversations"
    )
    if oversized_df.isEmpty():
        return _build_single_parts(messages_df)
    flagged_df = skew_aware_join(
        messages_df, oversized_df, ["conversation"], "left", oversized_df
    )
    split_df = _split_into_parts(
        flagged_df.filter("count IS NOT NULL").drop("count"), weight, turns_per_part
    )
    return _build_single_parts(flagged_df.filter("count IS NULL")).unionByName(
        split_df, allowMissingColumns=True
    )


def _build_single_parts(messages_df: DataFrame) -> DataFrame:
    collected_df = messages_df.groupBy("conversation").agg(
        sort_array(collect_list("message")).alias("said")
    )
    return collected_df.selectExpr(
        "conversation.*",
        "0 AS part",
        "1 AS n_parts",
        "said.role roles",
        "said.text texts",
    )


def _split_into_parts(
    messages_df: DataFrame, weight: Column, turns_per_part: int
) -> DataFrame:
    """Number turns with a range-partitioned sort and split at each multiple of ``turns_per_part`` in running weight."""
    ranked_df = with_global_row_number(messages_df, ["conversation", "message"])
    cumulative_df = running(
        ranked_df,
        ["conversation"],
        "rank",
        {"before": RunningAggregate(F.sum, weight, with_ties=False)},
    )
    part_sql = f"int(zeroifnull(before) div {turns_per_part}) AS part"
    assigned_df = materialize(
        cumulative_df.selectExpr(
            "conversation", part_sql, "rank", "message.role", "message.text"
        ),
        "turns",
    )

    bounds_df = assigned_df.groupBy(*_PART_KEY_COLUMNS).agg(
        F.min("rank").alias("first"), (F.max("rank") + 1).alias("end")
    )
    summary_aggs = (
        F.min("first").alias("origin"),
        F.max("end").alias("finish"),
        count("*").cast("int").alias("n_parts"),
    )
    bounds_df = join_summary(
        bounds_df,
        bounds_df.groupBy("conversation").agg(*summary_aggs),
        ["conversation"],
        "n_parts",
    )
    context_sql = ", ".join(
        f"sequence({bound} - {CONTEXT_TURNS}, {bound} + {CONTEXT_TURNS - 1})"
        for bound in ("origin", "first", "end", "finish")
    )
    context_ranks_df = bounds_df.withColumn(
        "rank", expr(f"explode(array_distinct(concat({context_sql})))")
    )
    context_df = context_ranks_df.filter("rank < first OR rank >= end").join(
        assigned_df.drop("part"), ["conversation", "rank"]
    )

    turns_by_part = assigned_df.unionByName(
        context_df.select(*assigned_df.columns)
    ).groupBy(*_PART_KEY_COLUMNS)
    collected_df = turns_by_part.agg(
        sort_array(collect_list(struct("rank", "role", "text"))).alias("said")
    )
    return collected_df.join(bounds_df, _PART_KEY_COLUMNS).selectExpr(
        "conversation.*",
        "part",
        "n_parts",
        "said.role AS roles",
        "said.text AS texts",
        "transform(said.rank, rank -> rank - origin) AS places",
        "first - origin AS first",
        "end - origin AS end",
        "finish - origin AS n_turns",
    )
