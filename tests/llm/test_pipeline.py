"""All test documents are synthetic, including the low-quality text and copyright notices."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    make_near_duplicate,
    generate_prose,
    unpack_token_ids,
)
from tests.support import create_df, collect_rows
from trimeter.llm.queries import SCHEMAS
from trimeter.plans.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_produces_expected_output(spark, tmp_path, byte_bpe):
    good_texts = {doc_id: generate_prose(doc_id) for doc_id in range(100, 140)}
    uppercase_texts = {
        doc_id: generate_prose(doc_id).upper() for doc_id in range(200, 220)
    }
    labels = [
        (doc_id, int(doc_id in good_texts), 0)
        for doc_id in [*good_texts, *uppercase_texts]
        if doc_id % 2
    ]
    create_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_with_notice = {
        doc_id: f"{generate_prose(doc_id)}\nCopyright {doc_id} all rights reserved"
        for doc_id in range(300, 304)
    }
    rows = [
        *(good_texts | uppercase_texts | texts_with_notice).items(),
        (400, generate_prose(400, 60) * 3),
        (401, good_texts[100]),
        *EDGE_CASE_ROWS,
    ]

    docs, outputs = documents(spark, rows, clashing=True), {}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMN_NAMES,
        ]
        outputs[name] = {
            doc_id: (text, n_chars)
            for doc_id, text, _, _, n_chars, *_ in collect_rows(docs)
        }

    assert (
        not uppercase_texts.keys() & outputs["quality_classifier"].keys()
        and 400 in outputs["quality_classifier"]
    )
    assert (
        outputs["quality_rules"].keys()
        == outputs["line_dedup"].keys()
        == {*good_texts, *texts_with_notice, 401, 6, 7, None}
    )
    assert all(
        outputs["line_dedup"][doc_id]
        == (generate_prose(doc_id), len(generate_prose(doc_id)))
        for doc_id in texts_with_notice
    )
    assert outputs["line_dedup"].keys() - outputs["simhash_near_dedup"].keys() == {401}
    assert docs.filter("doc_id = 7").count() == 2
    (piece,) = (
        packing_stage(spark, docs, str(tmp_path)).filter("doc_id = 301").collect()
    )
    assert unpack_token_ids(piece.ids) == reference_token_ids(
        byte_bpe, generate_prose(301)
    ) + [0]


def test_deduplicates_multiline_near_duplicates_without_leaving_fragments(
    spark, tmp_path
):
    long_text = generate_prose(1, 3000)
    two_line_text = generate_prose(2, 6000, words_per_line=4000)
    paired_text = generate_prose(3, 3000)
    notice = "This page may be copied freely as long as this notice stays with it"
    texts = [
        long_text,
        make_near_duplicate(long_text, 40),
        f"{long_text} and more",
        two_line_text,
        f"{two_line_text} one",
        f"{two_line_text} two three",
    ]
    texts += [
        paired_text,
        make_near_duplicate(paired_text, 7),
        *(f"{generate_prose(seed)}\n{notice}" for seed in (4, 5, 6)),
        f"Home page\n{notice}",
    ]
    docs = documents(spark, list(enumerate(texts)))
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_per_group,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), stage.__name__)
    expected = {
        0: long_text,
        3: two_line_text,
        6: paired_text,
        8: generate_prose(4),
        9: generate_prose(5),
        10: generate_prose(6),
    }
    assert dict(collect_rows(docs.select("doc_id", "text"))) == expected


def test_job_writes_sequences_and_prints_report(spark, tmp_path, byte_bpe, capsys):
    rows = [
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (3, generate_prose(1)),
        (4, "too short"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], SCHEMAS["labels"]).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])

    assert [int(line.split()[-1]) for line in capsys.readouterr().out.splitlines()] == [
        4,
        4,
        3,
        3,
        2,
        2,
        1,
    ]
    (sequence,) = spark.read.parquet(f"{tmp_path}/out/sequences").collect()
    first_tokens, second_tokens = (
        reference_token_ids(byte_bpe, generate_prose(doc_id))
        for doc_id in sequence.doc_ids
    )
    assert sorted(sequence.doc_ids) == [1, 2] and unpack_token_ids(sequence.ids) == [
        *first_tokens,
        0,
        *second_tokens,
        0,
    ]


def test_empty_tables_produce_empty_result(spark, tmp_path):
    for name in ("documents", "labels"):
        create_df(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
