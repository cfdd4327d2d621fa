"""Synthetic test documents: ordinary prose, plus edge-case rows that every operator must handle."""

import random
from functools import cache

import numpy as np
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from trimeter.llm.queries import SCHEMAS

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "KEY_",
    "_key",
    "content",
    "count",
    "place",
    "rank",
    "row",
    "size",
    "ids",
    "kept",
    "n_words",
    "a.b",
]
CONFLICTING_COLUMN_NAMES += [
    "fingerprint",
    "cohort",
    "rejected",
    "line_numbers",
    "dropped",
    "range",
    "part",
    "_slice",
    "x0",
    "wins",
]

thorough_settings = settings(
    max_examples=300,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)

# Covers contractions, whitespace variants, combining marks, non-Latin scripts, special tokens and long runs.
_FRAGMENTS = [
    *"aerst'' \n\t.,!1<=\0",
    "ll",
    "ve",
    "The",
    "ing",
    "23",
    "  ",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "é",
]
_FRAGMENTS += [
    "é",
    "̧",
    "̸",
    "Σ",
    "İ",
    "中",
    "😀",
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "<|endoftext|>",
    "<|",
]
_FRAGMENTS += ["endoftext", "|>"]
edge_case_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)
texts_with_runs = st.lists(
    edge_case_texts | st.sampled_from(["-" * 300, "ab" * 250, " " * 400]), max_size=4
).map("".join)


def generate_prose(seed: int, n_words: int = 120, words_per_line: int = 30) -> str:
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "mo",
        "li",
        "sut",
        "ve",
        "an",
        "do",
        "ke",
        "bri",
        "o",
        "us",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_near_duplicate(text: str, word_index: int) -> str:
    """Return the text with the word at ``word_index`` modified."""
    words = text.split(" ")
    return " ".join(
        [*words[:word_index], f"x{words[word_index]}", *words[word_index + 1 :]]
    )


EDGE_CASE_ROWS = [
    (7, generate_prose(7)),
    (7, generate_prose(7)),
    (7, generate_prose(8)),
    (-3, None),
    (2**40, ""),
    (4, " \t\n\r\n "),
    (None, generate_prose(9)),
    (5, "Ünïcode 中文 😀 é it's <|endoftext|> 12,5"),
    (6, generate_prose(10, 40_000)),
    (1, "x" * 5000),
]


def documents(spark, rows: list[tuple], clashing: bool = False):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    docs = create_df(spark, full_rows, SCHEMAS["documents"]).coalesce(2)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
