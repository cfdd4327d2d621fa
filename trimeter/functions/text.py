"""Column functions for tokenizing and measuring text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    element_at,
    encode,
    get,
    lit,
    nullif,
    octet_length,
    replace,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trimeter.functions.binding import let


def words(text: Column) -> Column:
    """Split single-line text on single spaces, preserving case and punctuation.

    Leading and inner empty tokens are kept and trailing ones are dropped. An empty string yields
    one empty token; null or all-space text yields an empty array.
    """
    trimmed = rtrim(text)
    return when((trimmed != "") | (text == ""), split(trimmed, " ")).otherwise(array())


def whitespace_words(text: Column) -> Column:
    """Split multi-line text on spaces, tabs and line breaks, dropping empty tokens."""
    return coalesce(array_remove(split(text, r"[ \t\r\n]"), ""), array())


def lines(content: Column) -> Column:
    """Split file content into lines on LF, CR or CRLF. A trailing line terminator does not add an empty line."""
    normalized = replace(replace(content, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    split_lines = split(coalesce(normalized, lit("")), "\n")
    return let(
        split_lines,
        lambda arr: F.slice(
            arr, 1, size(arr) - (element_at(arr, -1) == "").cast("int")
        ),
    )


def comma_fields(line: Column) -> Column:
    """Split an unquoted CSV line into fields, dropping trailing empty ones. Return null if no fields remain."""
    return split(nullif(rtrim(line, lit(",")), lit("")), ",")


def tally(items: Column) -> Column:
    """Count the occurrences of each word in an array, returning ``array<struct<word, n>>`` in code point order.

    Sorts and run-length encodes the array within each row, which avoids a shuffle.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        positions = sequence(lit(0), size(sorted_items))
        run_boundaries = F.filter(
            positions,
            lambda i: ~get(sorted_items, i).eqNullSafe(get(sorted_items, i - 1)),
        )
        return let(
            run_boundaries,
            lambda bounds: transform(
                F.slice(bounds, 2, size(bounds)),
                lambda end, i: struct(
                    sorted_items[end - 1].alias("word"),
                    (end - bounds[i]).cast("long").alias("n"),
                ),
            ),
        )

    return let(sort_array(items), run_length_encode)


def utf16_length(word: Column | str) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as 2."""
    return shiftright(octet_length(encode(word, "UTF-16LE")), 1)
