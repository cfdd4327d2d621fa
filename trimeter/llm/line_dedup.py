"""Remove lines whose template recurs across documents, even if names, dates or numbers differ.

A template is recurring if it appears in at least ``min_documents`` distinct texts. Exact copies and duplicate rows
therefore count once and are treated identically, and repeats within one text do not count. Lines are split on line
feeds, and blank lines are never considered recurring.

A text with more than half of its tokens in recurring lines is a near duplicate, which is evidence of copying rather
than of boilerplate. A short template that recurs among the other, unrelated texts is boilerplate and is removed
everywhere. Any other recurring template is body text, which must remain in the corpus: it is kept in the text with the
lowest id (nulls last, ties broken by hash).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from trimeter.arguments import require_positive
from trimeter.functions.binding import let
from trimeter.llm.corpus import (
    join_decisions,
    row_key,
    select_texts,
    unique_column_name,
)
from trimeter.llm.line_templates import TemplateTree
from trimeter.plans.scratch import Materializer, materialize, working_tables
from trimeter.plans.sieve import prefilter_by_keys
from trimeter.plans.skew import join_summary

MIN_DOCUMENTS = 3
DEFAULT_TEMPLATE_TREE = TemplateTree()

# A line with at least this many tokens is treated as a paragraph, never as boilerplate.
BODY_TOKENS = 30

# With ``whole_copies``, a text is emptied if at least this percentage of its tokens would be removed and some of
# those lines recur only because of near duplicates.
DROP_ALL_LINES_PERCENT = 80


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = DEFAULT_TEMPLATE_TREE,
    count_column: str | None = None,
    whole_copies: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` from ``text``, preserving all rows and columns.

    A text with no lines to remove is unchanged, including a null text. A text with every line removed becomes empty.
    ``count_column`` names a column to add, or replace, with the number of lines removed.
    """
    numbers_col = unique_column_name(docs, "line_numbers")
    with_decisions = join_decisions(
        docs, find_recurring_lines(docs, min_documents, keep_first, tree, whole_copies)
    )
    cleaned_text = when(isnull(numbers_col), col("text")).otherwise(
        _remove_lines(col("text"), col(numbers_col))
    )
    extra_columns = (
        {count_column: zeroifnull(array_size(numbers_col)).cast("long")}
        if count_column
        else {}
    )
    joined = with_decisions.select("row.*", col("line_numbers").alias(numbers_col))
    return joined.withColumns({"text": cleaned_text} | extra_columns).drop(numbers_col)


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    tree: TemplateTree = DEFAULT_TEMPLATE_TREE,
    whole_copies: bool = False,
) -> DataFrame:
    """Return each affected ``key`` (see ``row_key``), the zero-based ``line_numbers`` to remove, and its row ``count``.

    With ``keep_first``, boilerplate is also kept in its first text. With ``whole_copies``, lines that recur only among
    near duplicates are not removed individually: a text that would lose at least ``DROP_ALL_LINES_PERCENT`` of its
    tokens is emptied, and any other text keeps those lines. Enable it before near-duplicate detection, which would not
    recognize a partially removed copy.
    """
    require_positive(min_documents=min_documents)
    with working_tables(docs.sparkSession) as store:
        occurrences = _find_template_occurrences(docs, min_documents, tree, store)
        with_stats = join_summary(
            occurrences,
            store(_aggregate_template_stats(occurrences)),
            ["template_id"],
            "n_lines",
        )
        is_copied = col("n_unrelated") < min_documents
        should_keep_first = (
            is_copied | (col("place.n_tokens") >= BODY_TOKENS) | lit(keep_first)
        )
        removable = with_stats.filter(
            ~should_keep_first | expr("key.content != first_content")
        )
        # The size of each collected set is bounded by the number of lines in its text.
        texts = removable.groupBy("key", "count", "extent").agg(
            collect_set("place").alias("going"),
            collect_set(when(~is_copied, col("place"))).alias("common"),
        )
        line_numbers = _select_lines_to_drop() if whole_copies else col("going.number")
        decisions = texts.select(
            "key", line_numbers.alias("line_numbers"), "count"
        ).filter("size(line_numbers) > 0")
        return materialize(decisions, "recurring-lines")


def _find_template_occurrences(
    docs: DataFrame, min_documents: int, tree: TemplateTree, store: Materializer
) -> DataFrame:
    """Return each line (``place``) with a recurring ``template_id``, and its text's ``key``, ``count`` and ``extent``."""
    parsed = store(tree.parse(select_texts(docs, row_key().alias("key"))))
    frequent = store(tree.generalize(parsed, min_documents, store))
    # Most lines are unique, so filter them out before the join.
    candidates = prefilter_by_keys(
        parsed.select("key", "extent", "place", "home", "line_id"),
        frequent.select("line_id"),
    )
    matched = join_summary(candidates, frequent, ["home", "line_id"], "n_lines")
    by_template = matched.withColumn("template_id", explode("template_ids"))
    occurrences = store(
        by_template.groupBy("key", "extent", "place", "template_id").count()
    )
    totals = occurrences.groupBy("template_id").agg(
        count_distinct("key.content").alias("n_texts"), count("*").alias("n")
    )
    recurring = store(totals.filter(col("n_texts") >= min_documents).drop("n_texts"))
    return store(join_summary(occurrences, recurring, ["template_id"], "n").drop("n"))


def _aggregate_template_stats(occurrences: DataFrame) -> DataFrame:
    """Compute ``n_lines``, ``first_content`` and the number of unrelated texts (``n_unrelated``) per ``template_id``."""
    texts = occurrences.groupBy("key", "extent").agg(
        collect_set("place").alias("places"),
        collect_list("template_id").alias("template_ids"),
    )
    is_unrelated = 2 * _sum_tokens("places") <= col("extent.n_tokens")
    flagged = texts.select("key.*", "template_ids", is_unrelated.alias("is_unrelated"))
    by_template = flagged.withColumn("template_id", explode("template_ids")).groupBy(
        "template_id"
    )
    return by_template.agg(
        count("*").alias("n_lines"),
        F.min(struct(isnull("doc_id"), "doc_id", "content"))["content"].alias(
            "first_content"
        ),
        count_distinct(when(col("is_unrelated"), col("content"))).alias("n_unrelated"),
    )


def _select_lines_to_drop() -> Column:
    meets_threshold = 100 * _sum_tokens("going") >= DROP_ALL_LINES_PERCENT * col(
        "extent.n_tokens"
    )
    all_lines = sequence(lit(0), col("extent.n_lines") - 1)
    return when(
        meets_threshold & (size("going") > size("common")), all_lines
    ).otherwise(col("common.number"))


def _sum_tokens(lines_col: str) -> Column:
    return aggregate(
        lines_col, lit(0).cast("long"), lambda acc, line: acc + line["n_tokens"]
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers.cast("array<int>")
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
