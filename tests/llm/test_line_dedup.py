"""All names, dates and notices in these test documents are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    largest_partition_share,
    collect_rows,
)
from trimeter.llm import queries, queries_sql
from trimeter.llm.line_dedup import drop_recurring_lines
from trimeter.llm.line_templates import TemplateTree, tokenize_and_mask
from trimeter.settings import ROWS_PER_SALT_BUCKET, temporarily

NAMES = ["ada", "bo", "cy", "dee", "eli"]


def make_byline(index: int) -> str:
    return f"Posted by {NAMES[index]}  on 2025-01-0{index} in the\tforum"


def plain_tokens(line: str) -> tuple:
    tokens = tuple(token.decode() for token in line.encode().split())
    masked = tuple(
        None if set(token) & set("0123456789") else token for token in tokens
    )
    return tokens if masked.count(None) > len(tokens) / 2 else masked


def reference_templates(lines: set[tuple]) -> dict[tuple, list]:
    """Compute each line's templates by brute-force comparison with every line in the same leaf."""
    leaves = defaultdict(list)
    templates = defaultdict(list)
    for line in lines - {()}:
        leaves[len(line), line[:2]].append(line)
        if len(line) > 3:
            leaves[len(line), "any", line[:5][-3:]].append(line)
    for leaf, members in leaves.items():
        for line in members:
            support = [
                sum(other[pos] == word for other in members) if word else 0
                for pos, word in enumerate(line)
            ]
            n_kept = max(
                len(line) - line.count(None) - max(len(line) * 3 // 10, 2),
                math.ceil(len(line) / 2),
            )
            min_support = sorted(support, reverse=True)[n_kept - 1]
            templates[line].append(
                (
                    leaf,
                    tuple(
                        word if n >= min_support else None
                        for word, n in zip(line, support)
                    ),
                )
            )
    return templates


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    texts = {
        text: list(map(plain_tokens, text.split("\n")))
        for _, text in sorted(rows)
        if text is not None
    }
    templates = reference_templates(
        {line for lines in texts.values() for line in lines}
    )
    templates_by_text = {
        text: {template for line in lines for template in templates[line]}
        for text, lines in texts.items()
    }
    n_texts, n_unrelated, seen, results = (
        Counter(
            template
            for text_templates in templates_by_text.values()
            for template in text_templates
        ),
        Counter(),
        set(),
        {},
    )
    for text, lines in texts.items():
        recurring = [
            line
            for line in lines
            if any(n_texts[template] >= 3 for template in templates[line])
        ]
        n_unrelated.update(
            templates_by_text[text]
            if sum(map(len, recurring)) <= sum(map(len, lines)) / 2
            else ()
        )

    def should_drop(line: tuple) -> bool:
        is_boilerplate = len(line) < 30 and any(
            n_unrelated[template] >= 3 for template in templates[line]
        )
        return is_boilerplate or any(
            n_texts[template] >= 3 and template in seen for template in templates[line]
        )

    for text, lines in texts.items():
        kept_lines = [
            raw_line
            for raw_line, line in zip(text.split("\n"), lines)
            if not should_drop(line)
        ]
        results[text] = "\n".join(kept_lines), len(lines) - len(kept_lines)
        seen |= templates_by_text[text]
    return [(doc_id, *results.get(text, (None, 0))) for doc_id, text in rows]


def run_line_dedup(spark, texts: list[str], **options) -> list[str]:
    result_df = drop_recurring_lines(
        documents(spark, list(enumerate(texts))), **options
    )
    return [
        text for _, text in sorted(collect_rows(result_df.select("doc_id", "text")))
    ]


def test_tokens_with_digits_are_masked_unless_they_are_most_of_the_line():
    assert tokenize_and_mask(b" took 45ms\tat 10.0.0.1\r") == [
        b"took",
        b"<*>",
        b"at",
        b"<*>",
    ]
    assert (
        tokenize_and_mask(b"Year 12 3.5") == [b"Year", b"12", b"3.5"]
        and tokenize_and_mask(b" ") == []
    )


def test_drops_short_templates_with_varying_names_and_keeps_data_rows(spark):
    people = [("ada", "lund"), ("bo", "reyes"), ("cy", "okafor")]
    templates = [
        "Posted by {0}",
        "Signed up: {0} {1}",
        "{0} wrote this comment on the forum",
        "{1} {0} likes your post",
    ]
    data_rows = [
        "Year 1914 4,100 52.1 7%",
        "Year 1987 93 0.4 12%",
        "Year 2020 5 77.7 1%",
    ]
    bodies = [
        f"{generate_prose(seed)}\n{row}\nIt was {generate_prose(seed + 9, 4)}"
        for seed, row in enumerate(data_rows)
    ]
    bodies = [
        f"{body}\n{first_name} or not" for body, (first_name, _) in zip(bodies, people)
    ]
    texts = [
        "\n".join([body, *(template.format(*person) for template in templates)])
        for body, person in zip(bodies, people)
    ]
    assert run_line_dedup(spark, texts) == bodies


def test_keeps_first_occurrence_of_near_duplicate_body(spark):
    poem = generate_prose(1, 60, words_per_line=6)
    essay = generate_prose(2, 200, words_per_line=200)
    texts = [f"{poem}\n{generate_prose(seed, 5)}" for seed in (3, 4, 5)] + [
        make_near_duplicate(essay, pos) for pos in (9, 50, 99)
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        generate_prose(4, 5),
        generate_prose(5, 5),
        texts[3],
        "",
        "",
    ]


def test_keeps_first_occurrence_of_passage_shared_by_unrelated_texts(spark):
    passage = generate_prose(0, 55, words_per_line=55)
    bodies = [generate_prose(seed) for seed in (1, 2, 3)]
    assert run_line_dedup(spark, [f"{body}\n{passage}" for body in bodies]) == [
        f"{bodies[0]}\n{passage}",
        *bodies[1:],
    ]


def test_whole_copies_option_empties_document_or_drops_only_boilerplate(
    spark, either_plan
):
    body = generate_prose(0, 300)
    texts = [
        body,
        f"{body}\n{generate_prose(1, 70)}",
        f"{body}\n{generate_prose(2, 90)}",
        generate_prose(3),
        generate_prose(4),
        generate_prose(5),
    ]
    texts_with_notice = [f"{text}\nAll rights reserved" for text in texts]
    assert run_line_dedup(spark, texts_with_notice, whole_copies=True) == [
        body,
        "",
        *texts[2:],
    ]


def test_leaf_masks_variable_tokens_without_merging_dissimilar_lines():
    lines = [
        b"Login of ada has failed",
        b"Login of bo has failed",
        b"Login of users is easy",
    ]
    assert list(TemplateTree().templates(lines)) == [b"Login of <*> has failed"] * 2 + [
        lines[2]
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_templated_lines_and_preserves_other_content(spark, keep_first):
    posts = {20 + i: f"{make_byline(i)}\n\n{generate_prose(20 + i)}" for i in range(4)}
    posts |= {
        None: f"{generate_prose(30)}\n{make_byline(4)}\n{make_byline(4)}",
        25: make_byline(1),
        26: posts[20],
    }
    unchanged_rows = [
        (30, "in two texts\nonly"),
        (31, "in two texts"),
        (32, "in two texts"),
        (33, "again\n" * 5),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, [*posts.items(), *unchanged_rows], clashing=True)

    expected = [(doc_id, text, text, 0) for doc_id, text in unchanged_rows]
    for doc_id, text in posts.items():
        kept_lines = [
            line
            for line in text.split("\n")
            if "Posted" not in line or (keep_first and doc_id in (20, 26))
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                text,
                text.count("\n") + 1 - len(kept_lines),
            )
        )
    result_df = drop_recurring_lines(docs, keep_first=keep_first, count_column="n")
    assert result_df.columns == [*docs.columns, "n"]
    assert_same_rows(
        result_df,
        [
            (doc_id, new, "en", "web", len(old or ""), *CONFLICTING_COLUMN_NAMES, n)
            for doc_id, new, old, n in expected
        ],
    )


def test_skewed_leaves_match_sql_and_reference(spark, either_plan, tmp_path):
    rng = random.Random(4)

    def random_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c", "é", "d", "7"], [20, 4, 2, 1, 1, 1], k=rng.randint(0, 9)
            )
        )

    rows = [
        (i, "\n".join([generate_prose(i, i % 40), *(random_line() for _ in range(4))]))
        for i in range(80)
    ]
    rows += [(80, None), (81, rows[0][1])]
    documents(spark, rows).toPandas().to_parquet(tmp_path / "documents.parquet")
    result_df = queries.texts_without_boilerplate(spark, tmp_path)
    assert_matches_sql(result_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, tmp_path)
    assert_same_rows(result_df, reference_line_dedup(rows))


def test_detects_template_across_chunks_of_salted_leaf(spark):
    bodies = [f"Posted by {generate_prose(seed, 6)}" for seed in range(len(NAMES))]
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 1}):
        assert (
            run_line_dedup(
                spark, [f"{make_byline(i)}\n{text}" for i, text in enumerate(bodies)]
            )
            == bodies
        )


def test_handles_skewed_leaf_with_single_distinct_line(spark):
    bodies = [generate_prose(seed, 8) for seed in range(5)]
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 1}):
        assert (
            run_line_dedup(spark, [f"All rights reserved\n{text}" for text in bodies])
            == bodies
        )


def test_distributes_near_duplicate_long_lines_across_chunks(spark, monkeypatch):
    original_generalize = TemplateTree._generalize_in_chunks
    chunk_sizes = []

    def record_chunk_sizes(tree, lines, store):
        chunk_sizes.extend(
            row["count"] for row in lines.groupBy("leaf", "chunk").count().collect()
        )
        return original_generalize(tree, lines, store)

    monkeypatch.setattr(TemplateTree, "_generalize_in_chunks", record_chunk_sizes)
    long_line = generate_prose(0, 5000, words_per_line=5000)
    texts = [f"{long_line} {name}\n{name}" for name in NAMES]
    with temporarily(spark, {ROWS_PER_SALT_BUCKET.key: 20}):
        assert run_line_dedup(spark, texts) == [texts[0], *NAMES[1:]]
    assert sum(chunk_sizes) == 2 * len(NAMES) and max(chunk_sizes) < len(NAMES)


def test_distributes_duplicate_rows_across_partitions(spark, large_scale_plans):
    ids_df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "if(id < 3, id, NULL) AS doc_id"
    )
    docs = ids_df.selectExpr(
        "doc_id", r"concat('All rights reserved\n', coalesce(doc_id, 9)) AS text"
    )
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = drop_recurring_lines(docs)
        assert_same_rows(
            result_df,
            [(0, "All rights reserved\n0"), (1, "1"), (2, "2")] + [(None, "9")] * 1597,
        )
        assert largest_partition_share(result_df.where("text = '9'")) < 0.5


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_query_matches_sql_and_reference(spark, sample_dir):
    result_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, sample_dir)
    assert_same_rows(
        result_df,
        reference_line_dedup(
            [
                row[:2]
                for row in collect_rows(queries.read_corpus_table(spark, sample_dir))
            ]
        ),
    )
