"""Extract line templates with a fixed-depth parse tree, as in log mining (He et al., "Drain", ICWS 2017).

Lines are tokenized on ASCII whitespace. Tokens containing a digit are first masked as ``<*>``, unless they make up more
than half of the line, which is then treated as a data row. The tree routes each line to its primary leaf (``home``) by
token count and leading tokens. Because the leading tokens may be a name, the line also follows the wildcard branch at
those levels, and is routed to a secondary leaf (``detour``) by the next three tokens, or the last three of a shorter
line. Fewer tokens would often match by chance.

Within a leaf, a token's support is the number of distinct lines that have it at the same position. A line keeps its
highest-support tokens, including ties; the rest are variable fields and become ``<*>``. At least half of its tokens are
always left unchanged. Unlike merging lines incrementally, this is order-independent and lets a leaf be split across
tasks.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, collect_list, explode, pmod

from trimeter.arguments import require_positive
from trimeter.llm.batches import map_partitions, map_slices, rebatch_by_key
from trimeter.plans.scratch import Materializer
from trimeter.plans.shipping import ship_package
from trimeter.plans.sieve import prefilter_by_keys
from trimeter.plans.skew import skew_aware_join, join_summary
from trimeter.settings import ROWS_PER_SALT_BUCKET

WILDCARD = b"<*>"

# Number of tree levels below the wildcard branch.
LEVELS_AFTER_WILDCARDS = 3

# When sizing a leaf, a line counts as one extra row per this many bytes, so a few long lines can also trigger a split.
BYTES_PER_ROW = 1024

_DIGITS = b"0123456789"
_HAS_DIGIT = re.compile(rb"[0-9]").search

_CHUNK_KEY_COLUMNS = ["leaf", "chunk"]
_GENERALIZED_SCHEMA = "home long, line_id long, n_lines long, template_id long"


@dataclass(frozen=True)
class TemplateTree:
    """A parse tree with ``leading_tokens`` levels below the token count level.

    Up to ``variable_percent`` of a line's tokens may be variable fields, but even a short line is allowed
    ``variable_words``, which by default is enough for a full name. As a side effect, sentences of three or four words
    with the same prefix also share a template; set it to 0 to prevent this.
    """

    leading_tokens: int = 2
    variable_percent: int = 30
    variable_words: int = 2

    def __post_init__(self):
        require_positive(leading_tokens=self.leading_tokens)
        if not 0 <= self.variable_percent <= 50 or self.variable_words < 0:
            raise ValueError(
                f"between none and half of a line can be variable, got {self!r}"
            )

    def parse(self, texts: DataFrame) -> DataFrame:
        """Return one row per non-blank line, with its text's ``key`` and size (``extent``) and its position (``place``).

        A line is identified by its primary leaf (``home``) and ``line_id``; ``detour`` is its secondary leaf, if any.
        On a line's first occurrence in a batch, ``line`` holds its masked tokens joined by single spaces and
        ``n_lines`` its count in that batch; on later occurrences they are null and 0. ``weight`` grows with line length.
        """

        def parse_slice(batch: pa.RecordBatch) -> list:
            metadata, lines, lines_per_text = [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                for line_number, raw_line in enumerate(text.split(b"\n")):
                    if tokens := tokenize_and_mask(raw_line):
                        metadata += (
                            row,
                            line_number,
                            len(tokens),
                            self._home(tokens),
                            self._detour(tokens),
                        )
                        lines.append(b" ".join(tokens))
                lines_per_text.append(line_number + 1)
            rows, line_numbers, n_tokens, primary, secondary = (
                np.array(metadata, np.uint64).view(np.int64).reshape(-1, 5).T
            )
            line_ids = _line_ids(lines)
            n_lines = np.zeros(len(lines), np.int64)
            _, first_indices, counts = np.unique(
                line_ids, return_index=True, return_counts=True
            )
            n_lines[first_indices] = counts
            tokens_per_text = np.bincount(rows, n_tokens, len(lines_per_text)).astype(
                np.int64
            )
            text_sizes = pa.StructArray.from_arrays(
                [lines_per_text, tokens_per_text], ["n_lines", "n_tokens"]
            ).take(rows)
            positions = pa.StructArray.from_arrays(
                [line_numbers, n_tokens], ["number", "n_tokens"]
            )
            id_columns = [
                primary,
                line_ids,
                pa.array(secondary, mask=n_tokens <= LEVELS_AFTER_WILDCARDS),
            ]
            weights = (
                np.fromiter(map(len, lines), np.int64, len(lines)) // BYTES_PER_ROW + 1
            )
            deduped_lines = pa.array(lines, pa.binary(), mask=n_lines == 0)
            return [
                batch["key"].take(rows),
                text_sizes,
                positions,
                *id_columns,
                n_lines,
                deduped_lines,
                weights,
            ]

        key_schema = f"key {texts.schema['key'].dataType.simpleString()}"
        position_schema = "extent struct<n_lines: long, n_tokens: long>, place struct<number: long, n_tokens: long>"
        line_schema = "home long, line_id long, detour long, n_lines long, line string, weight long"
        return map_slices(
            texts, parse_slice, f"{key_schema}, {position_schema}, {line_schema}"
        )

    def generalize(
        self, parsed: DataFrame, min_lines: int, store: Materializer
    ) -> DataFrame:
        """Return ``home``, ``line_id``, ``n_lines`` and ``template_ids`` (one per leaf) for each distinct parsed line.

        Templates that occur fewer than ``min_lines`` times may be omitted, and leaves with fewer lines than that are not
        shuffled. A normal leaf is processed in a single task. An oversized leaf is split into chunks that share their
        token counts, which gives the same templates. ``parsed`` must be the materialized output of ``parse``.
        """
        rows_per_chunk = ROWS_PER_SALT_BUCKET.of(parsed.sparkSession)
        routed = parsed.filter("n_lines > 0").withColumn(
            "leaf", explode(array("home", "detour"))
        )
        routed = routed.filter("leaf IS NOT NULL")
        leaf_sizes = routed.groupBy("leaf").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("weight").alias("count")
        )
        frequent_leaves = store(
            leaf_sizes.filter(col("n_lines") >= min_lines).drop("n_lines")
        )
        lines = prefilter_by_keys(
            routed.select("leaf", "home", "line_id", "n_lines", "line"),
            frequent_leaves.select("leaf"),
        )
        oversized = store(frequent_leaves.filter(col("count") > rows_per_chunk))
        if oversized.isEmpty():
            generalized = self._generalize_in_tasks(lines, min_lines)
        else:
            joined = skew_aware_join(lines, oversized, ["leaf"], "left", oversized)
            chunk = pmod("line_id", ceil(col("count") / rows_per_chunk)).alias("chunk")
            by_line = joined.filter("count IS NOT NULL").groupBy(
                "leaf", chunk, "home", "line_id", "line"
            )
            chunk_results = self._generalize_in_chunks(
                store(by_line.agg(F.sum("n_lines").alias("n_lines"))), store
            )
            generalized = self._generalize_in_tasks(
                joined.filter("count IS NULL"), min_lines
            ).unionByName(chunk_results)
        aggregations = F.max("n_lines").alias("n_lines"), collect_list(
            "template_id"
        ).alias("template_ids")
        return generalized.groupBy("home", "line_id").agg(*aggregations)

    def templates(
        self, lines: list[bytes], global_supports: Mapping[int, int] | None = None
    ) -> Iterator[bytes]:
        """Yield the template of each distinct masked line in one leaf.

        If ``lines`` is only a chunk of the leaf, ``global_supports`` gives the leaf-wide support of the fields that also
        occur in other chunks.
        """
        rows = [line.split(b" ") for line in lines]
        n_tokens = len(rows[0])
        n_variable = max(n_tokens * self.variable_percent // 100, self.variable_words)
        supports = (
            _token_supports(column, position, global_supports)
            for position, column in enumerate(zip(*rows))
        )
        for line, tokens, counts in zip(lines, rows, zip(*supports)):
            sorted_counts = sorted(counts)
            n_constant = max(
                n_tokens - sorted_counts.count(0) - n_variable, (n_tokens + 1) // 2
            )
            if (min_support := sorted_counts[-n_constant]) <= 1:
                yield line
            else:
                yield b" ".join(
                    [
                        token if count >= min_support else WILDCARD
                        for token, count in zip(tokens, counts)
                    ]
                )

    def _home(self, tokens: list[bytes]) -> int:
        return xxhash.xxh64_intdigest(
            b" ".join(tokens[: self.leading_tokens]), 2 * len(tokens)
        )

    def _detour(self, tokens: list[bytes]) -> int:
        routing_tokens = tokens[: self.leading_tokens + LEVELS_AFTER_WILDCARDS][
            -LEVELS_AFTER_WILDCARDS:
        ]
        return xxhash.xxh64_intdigest(b" ".join(routing_tokens), 2 * len(tokens) + 1)

    def _generalize_in_tasks(self, lines: DataFrame, min_lines: int) -> DataFrame:
        def generalize_leaves(batch: pa.RecordBatch) -> list:
            leaves = batch["leaf"].to_numpy()
            counts = batch["n_lines"].to_numpy()
            texts = batch["line"].cast(pa.binary())
            _, starts, sizes = np.unique(leaves, return_index=True, return_counts=True)
            is_frequent = np.add.reduceat(counts, starts) >= min_lines
            results = []
            for start, end in zip(starts[is_frequent], (starts + sizes)[is_frequent]):
                occurrences = zip(
                    texts[start:end].to_pylist(), counts[start:end].tolist()
                )
                results += (
                    (leaves[start], *row)
                    for row in self._frequent_lines(occurrences, min_lines)
                )
            leaf_ids, frequent, n_lines, templates = (
                zip(*results) if results else [()] * 4
            )
            primary_leaves = np.array(
                [self._home(line.split(b" ")) for line in frequent], np.uint64
            ).view(np.int64)
            return [
                primary_leaves,
                _line_ids(frequent),
                list(n_lines),
                _line_ids(templates) ^ np.array(leaf_ids, np.int64),
            ]

        return map_partitions(
            lines.select("leaf", "n_lines", "line")
            .repartition("leaf")
            .sortWithinPartitions("leaf"),
            lambda batches: map(generalize_leaves, rebatch_by_key(batches, "leaf")),
            _GENERALIZED_SCHEMA,
        )

    def _frequent_lines(
        self, occurrences: Iterable[tuple[bytes, int]], min_lines: int
    ) -> list[tuple]:
        """Return (line, count, template) for each line in a leaf whose template occurs at least ``min_lines`` times."""
        line_counts = defaultdict(int)
        template_counts = defaultdict(int)
        for line, count in occurrences:
            line_counts[line] += count
        rows = list(
            zip(line_counts, line_counts.values(), self.templates(list(line_counts)))
        )
        for _, count, template in rows:
            template_counts[template] += count
        return [row for row in rows if template_counts[row[2]] >= min_lines]

    def _generalize_in_chunks(self, lines: DataFrame, store: Materializer) -> DataFrame:
        def generalize_chunk(chunk: pa.Table, shared: pa.Table) -> pa.Table:
            fields = shared["field"].to_numpy().view(np.uint64).tolist()
            global_supports = dict(zip(fields, shared["support"].to_numpy().tolist()))
            template_ids = _line_ids(
                self.templates(
                    chunk["line"].cast(pa.binary()).to_pylist(), global_supports
                )
            )
            template_ids ^= chunk["leaf"].to_numpy()
            return chunk.select(["home", "line_id", "n_lines"]).append_column(
                "template_id", pa.array(template_ids)
            )

        ship_package(lines.sparkSession)
        chunks = lines.groupBy(*_CHUNK_KEY_COLUMNS)
        counts = store(
            chunks.applyInArrow(
                _count_fields, "leaf long, chunk long, field long, n long"
            )
        )
        totals = counts.groupBy("leaf", "field").agg(
            F.sum("n").alias("support"), F.count("*").alias("n_chunks")
        )
        # Skip fields that occur in only one chunk, since their support can be computed locally.
        shared = join_summary(
            counts.drop("n"),
            store(totals.filter("n_chunks > 1")),
            ["leaf", "field"],
            "n_chunks",
        )
        return chunks.cogroup(
            shared.drop("n_chunks").groupBy(*_CHUNK_KEY_COLUMNS)
        ).applyInArrow(generalize_chunk, _GENERALIZED_SCHEMA)


def tokenize_and_mask(line: bytes) -> list[bytes]:
    """Split a line into tokens and mask those containing a digit, unless they make up more than half of the tokens."""
    tokens = line.split()
    if len(line.translate(None, _DIGITS)) == len(line):
        return tokens
    masked = [WILDCARD if _HAS_DIGIT(token) else token for token in tokens]
    return tokens if 2 * masked.count(WILDCARD) > len(masked) else masked


def _count_fields(chunk: pa.Table) -> pa.Table:
    """Count the lines (``n``) in a chunk for each distinct ``field``, a token's hash seeded with its position."""
    rows = [line.split(b" ") for line in chunk["line"].cast(pa.binary()).to_pylist()]
    fields, counts = [], []
    for position, token_counts in enumerate(map(Counter, zip(*rows))):
        fields += map(xxhash.xxh64_intdigest, token_counts, repeat(position))
        counts += token_counts.values()
    keys = {name: pa.repeat(chunk[name][0], len(fields)) for name in _CHUNK_KEY_COLUMNS}
    return pa.table(
        keys | {"field": np.array(fields, np.uint64).view(np.int64), "n": counts}
    )


def _token_supports(
    column: Sequence[bytes], position: int, global_supports: Mapping[int, int] | None
) -> Iterable[int]:
    """Return the support of each line's token at the given position. Wildcards never match other tokens."""
    if not global_supports and len({WILDCARD, *column}) > len(column):
        return repeat(1, len(column))
    counts = Counter(column)
    if global_supports:
        counts = {
            token: global_supports.get(xxhash.xxh64_intdigest(token, position), n)
            for token, n in counts.items()
        }
    counts[WILDCARD] = 0
    return map(counts.get, column)


def _line_ids(lines: Iterable[bytes]) -> np.ndarray:
    """Hash lines to match Spark's ``xxhash64``. Ids are only compared within a leaf, so collisions are negligible."""
    return np.array(
        [xxhash.xxh64_intdigest(line, 42) for line in lines], np.uint64
    ).view(np.int64)
