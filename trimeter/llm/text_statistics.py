"""Word, symbol and repetition counts for a text column, using only built-in SQL functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trimeter.functions.binding import let

WINDOW_WORDS = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols`` and ``n_capitals``: the number of ``#*$%&|<>`` characters and of uppercase letters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a duplicated five-word window, including its first occurrence.
    """
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": _count_matching_chars(_SYMBOLS, text),
            "n_dup_lines": let(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_matching_chars(r"\p{Lu}", text),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), ""), build_counts)


def _count_matching_chars(char_class: str, text: Column) -> Column:
    return F.length(
        array_join(regexp_extract_all(text, lit(f"{char_class}{char_class}*"), 0), "")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicated windows. A cheap hash check rules out most texts; the rest compare the actual words."""

    def get_window(items: Column, start: Column) -> list[Column]:
        return [items[start + offset] for offset in range(WINDOW_WORDS)]

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    window_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(*get_window(word_hashes, start))
        ),
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    all_distinct = size(array_distinct(window_hashes)) == size(words) - WINDOW_WORDS + 1
    duplicate_starts = let(sort_array(windows), _duplicate_window_starts)
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(let(duplicate_starts, _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            get(windows, index - 1)["words"], get(windows, index + 1)["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the start of the next to avoid double counting."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
