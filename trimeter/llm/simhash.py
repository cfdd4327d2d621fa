"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` consecutive words is joined
with spaces and hashed with XXH64; a shorter text forms a single shingle. Each fingerprint bit is a majority vote over
the hashes, with ties giving 0. Null text or text without words has fingerprint 0 and is matched like any other.
Documents whose fingerprints are within Hamming distance ``max_distance`` share an edge, and each connected component
is a duplicate group. The search is exact: no edge is missed.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lower,
    lpad,
    row_number,
    struct,
    xxhash64,
)

from trimeter.arguments import require_positive
from trimeter.llm.batches import map_slices
from trimeter.llm.corpus import row_key, split_by_decisions, select_texts
from trimeter.llm.hamming_links import find_hamming_edges, require_valid_distance
from trimeter.plans.components import connected_components
from trimeter.plans.partitions import repartition_small_input
from trimeter.plans.scratch import materialize, working_tables
from trimeter.plans.skew import join_summary

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Number of hashes per batch when counting set bits.
HASHES_PER_COUNT = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's lowest id) per row, including duplicates.

    Rows with a null id are matched like any other; a group with only null ids has a null ``component_id``. Only
    distinct fingerprints are searched, so exact duplicates add no search cost. Other columns are ignored.
    """
    rows, components = _group_fingerprints(docs, shingle_words, max_distance)
    groups = components.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_fingerprints")
    )
    labeled = materialize(
        join_summary(components, groups, ["root"], "n_fingerprints"), "simhash-groups"
    )
    return join_summary(rows, labeled, ["fingerprint"], "n_rows").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the lowest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the whole row. Selection runs on keys only, and
    documents without duplicates are not shuffled.
    """
    rows, components = _group_fingerprints(docs, shingle_words, max_distance)
    key_counts = (
        join_summary(rows, components, ["fingerprint"], "n_rows")
        .groupBy("root", "doc_id", "content")
        .count()
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "content")
    with working_tables(docs.sparkSession) as store:
        members = store(key_counts)
        groups = members.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.sum("count").alias("n_rows")
        )
        candidates = join_summary(
            members, store(groups.filter("n_rows > 1")), ["root"], "n_rows"
        )
        key = struct("doc_id", "content").alias("key")
        is_canonical = (sort_key == col("first")).alias("wins")
        decisions = materialize(
            candidates.select(key, "count", is_canonical).filter(
                "count > 1 OR NOT wins"
            ),
            "duplicates",
        )
    joined, passthrough = split_by_decisions(docs, decisions)
    # Exclude the text from the hash: the key already covers it, and it is by far the largest column.
    window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").dropFields("text").cast("string"))
    )
    deduplicated = (
        joined.filter("wins IS NOT false")
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
    )
    return deduplicated.select("row").union(passthrough.select("row")).select("row.*")


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, HASHES_PER_COUNT):
        shifted = (
            words[start : start + HASHES_PER_COUNT]
            for start in range(offset, offset + shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted))
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's row count, lowest id and component ``root``."""
    require_positive(shingle_words=shingle_words)
    require_valid_distance(max_distance)

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return [
            batch["doc_id"],
            batch["content"],
            [simhash(text, shingle_words) for text in texts],
        ]

    texts = select_texts(docs, row_key()["content"].alias("content"))
    rows = materialize(
        map_slices(
            texts, fingerprint_batch, "doc_id long, content long, fingerprint long"
        ),
        "simhashes",
    )
    with working_tables(docs.sparkSession) as store:
        by_fingerprint = rows.groupBy("fingerprint")
        distinct = store(
            by_fingerprint.agg(
                count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
            )
        )
        edges = find_hamming_edges(
            repartition_small_input(distinct, "fingerprint"), max_distance, store
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        components = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        return rows, materialize(components, "simhash-classes")
