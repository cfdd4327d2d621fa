"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``conversations`` tables.

Tokenizer files are read from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
    when,
)

from trimeter.llm.batches import Batches, map_partitions
from trimeter.llm.chat import build_chatml_template, format_parts, parse_chatml
from trimeter.llm.collocations import find_collocations
from trimeter.llm.conversations import TURNS_PER_PART, build_conversation_parts
from trimeter.llm.corpus import sanitize_text
from trimeter.llm.line_dedup import drop_recurring_lines
from trimeter.llm.packing import split_into_pieces, pack_pieces
from trimeter.llm.periodic_runs import detect_periodic_runs, most_repeated_run
from trimeter.llm.prefix_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from trimeter.llm.quality_classifier import (
    QualityModel,
    grade_documents,
    train_quality_model,
)
from trimeter.llm.quality_rules import evaluate_quality_rules
from trimeter.llm.quoting import unescape
from trimeter.llm.sharding import document_size, write_shards
from trimeter.llm.simhash import fingerprint_hex, find_near_duplicate_groups
from trimeter.llm.streaming_bpe import round_trip_documents
from trimeter.llm.token_files import read_token_files, write_token_files
from trimeter.llm.winnowing import fingerprint, jaccard_similarity
from trimeter.queries.inputs import resolve_output_dir
from trimeter.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# File name and end-of-document token id for each tokenizer.
WORD_BPE, WORD_BPE_END_ID = "word_bpe_49k.json", 2
BYTE_BPE, BYTE_BPE_END_ID = "byte_bpe_50k.json", 0

TOKEN_LIMIT = 512
N_SHARDS = 24

# Grades derived from the labels, from worst to best.
JUNK, TOXIC, GOOD = range(3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def train_quality_model_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a model for ``docs``. Low quality always maps to ``JUNK``, and labels that imply no grade are ignored."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when(toxic == 1, TOXIC)
        .when((quality == 1) & (toxic == 0), GOOD)
    )
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.select("doc_id", grade.alias("grade")))


def revision_report(revisions: DataFrame) -> DataFrame:
    """Report the Jaccard similarity of ``text`` to its ``edited`` version and to ``next_text``, with each ``doc_id``.

    Fingerprints are reported as SHA-256 digests of their hashes and positions. Nulls are treated as empty texts.
    """
    fingerprints = revisions.select(
        "doc_id",
        length(sanitize_text()).cast("long").alias("n_chars"),
        sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        *(fingerprint(name).alias(name) for name in ("text", "edited", "next_text")),
    )
    return fingerprints.select(
        *fingerprints.columns[:3],
        sha2(to_json("text"), 256).alias("fingerprint"),
        sha2(to_json("edited"), 256).alias("edited_fingerprint"),
        jaccard_similarity(col("text"), col("edited")).alias("near_edited"),
        jaccard_similarity(col("text"), col("next_text")).alias("near_next"),
        size("text.hashes").alias("n_hashes"),
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and report each document's location and checksum."""
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, output_dir, get_tokenizer_path(WORD_BPE, tokenizer_dir), WORD_BPE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return round_trip_documents(
        read_corpus_table(spark, data_dir), get_tokenizer_path(WORD_BPE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_budget_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, whether it exceeds the limit, and how many code points fit within it."""
    counts = col("counts")
    return prefix_token_counts(
        read_corpus_table(spark, data_dir), get_tokenizer_path(BYTE_BPE, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        total_tokens(counts).alias("n_tokens"),
        (total_tokens(counts) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it is an outlier for its language and source."""
    return evaluate_quality_rules(read_corpus_table(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", fingerprint_hex("fingerprint"))


def sequence_packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's placement in the training sequences, with a checksum instead of its token ids."""
    docs = read_corpus_table(spark, data_dir)
    pieces = split_into_pieces(
        docs, get_tokenizer_path(BYTE_BPE, tokenizer_dir), BYTE_BPE_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def conversation_report(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format each conversation as ChatML, parse it back, and report digests of its turns and loss-span text.

    Digests must be computed sequentially, so a multi-part conversation is streamed through a single task in part order.
    """
    parts = build_conversation_parts(turns, turns_per_part)
    sorted_multipart = (
        parts.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_partitions(
        format_parts(
            parts.filter("n_parts = 1").union(sorted_multipart), build_chatml_template()
        ),
        _parse_conversation_batches,
        schema,
    )


def _parse_conversation_batches(batches: Batches) -> Iterator[list]:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    reports = (
        _compute_conversation_digests(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(reports, 10_000)):
        yield list(map(list, zip(*chunk)))


def _compute_conversation_digests(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        for role, text in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and body text duplicated from earlier documents, and count the lines dropped per document."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return drop_recurring_lines(texts, count_column="n_dropped_lines")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labels and report each document's expected grade and probability of being ``GOOD``."""
    docs = read_corpus_table(spark, data_dir)
    return grade_documents(
        docs, train_quality_model_from_labels(docs, data_dir), min_grade=GOOD
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its parts, and ``n`` is the language's word count.
    """
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "n_words AS n"
    ranked = find_collocations(read_corpus_table(spark, data_dir))
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count and most repeated run, with digests of all runs and of the collapsed text."""
    formatted_runs = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = trim(
        regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return (
        detect_periodic_runs(docs)
        .withColumn("strongest", most_repeated_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            expr("1000 * strongest.length div strongest.period AS exponent_milli"),
            sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )


def shard_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as shards, then read them back and report each document's location and checksum.

    Shards are balanced by bytes. Adding a shard moves every shard boundary, so ``grown_shard`` is always null.
    """
    shards = write_shards(
        read_corpus_table(spark, data_dir), resolve_output_dir(spark, output), N_SHARDS
    )
    return shards.read(place_column="place").select(
        "doc_id",
        document_size().alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "place.*",
        lit(None).cast("int").alias("grown_shard"),
    )
