import hashlib
import math
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import create_df, collect_rows, parse_utc
from trimeter.functions.dates import utc_day, utc_month
from trimeter.functions.draws import fine_draw, portable_draw
from trimeter.functions.numbers import parse_decimal, short_decimal
from trimeter.functions.text import (
    comma_fields,
    lines,
    tally,
    utf16_length,
    whitespace_words,
    words,
)
from trimeter.functions.vectors import is_valid_vector, squared_distance
from trimeter.settings import temporarily


def evaluate(spark, function, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_rows(df.select(function(col("x"))))]


def assert_function_results(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_words_keeps_leading_and_inner_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
    }
    assert_function_results(
        spark,
        words,
        {**cases, None: [], "a\tb\t": ["a\tb\t"], "A a a.": ["A", "a", "a."]},
    )


def test_whitespace_words_drops_empty_tokens(spark):
    assert_function_results(
        spark,
        whitespace_words,
        {" a\t\r\nb ": ["a", "b"], "": [], None: [], "a\u00a0b\x0b": ["a\u00a0b\x0b"]},
    )


def test_lines_splits_only_on_line_feeds_and_carriage_returns(spark):
    cases = {
        "a\r\nb\rc\n": ["a", "b", "c"],
        "\n": [""],
        "\n\r": ["", ""],
        "a\n\n": ["a", ""],
        "a\r\r\n": ["a", ""],
    }
    assert_function_results(
        spark, lines, {**cases, "": [], None: [], "a\x85\u2028": ["a\x85\u2028"]}
    )


def test_comma_fields_drops_trailing_empty_fields(spark):
    cases = {
        ",a,,b,,": ["", "a", "", "b"],
        ", ,": ["", " "],
        ",,": None,
        "": None,
        None: None,
    }
    assert_function_results(spark, comma_fields, cases)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("ab\U0001f331\uffee", max_size=2), max_size=30), min_size=20
    )
)
def test_tally_matches_python_counter(spark, documents):
    expected = [
        [{"word": word, "n": n} for word, n in sorted(Counter(document).items())]
        for document in documents
    ]
    assert evaluate(spark, tally, documents, "array<string>") == expected


def test_utf16_length_counts_code_units(spark):
    cases = {
        "": 0,
        "abc": 3,
        "\u00e9": 1,
        "e\u0301": 2,
        "\U0001f331": 2,
        "\ufeffa": 2,
        None: None,
    }
    assert_function_results(spark, utf16_length, cases)


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {
        "4": 4.0,
        "+4.0e0": 4.0,
        ".5": 0.5,
        "5.": 5.0,
        "  -1E-2 ": -0.01,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x10",
        "4\n",
        "\t4",
        "4 4",
        "\u0664",
        None,
    ]
    assert_function_results(spark, parse_decimal, {**valid, **dict.fromkeys(invalid)})


def test_short_decimal(spark):
    assert_function_results(
        spark,
        short_decimal,
        {3.0: "3.0", 8 / 3: "2.6666667", -4 / 3: "-1.3333334", -0.0: "0.0"},
        "double",
    )
    assert_function_results(
        spark,
        short_decimal,
        {0.1 - (0.1 + 0.1 + 0.1) / 3: "0.0", 0.0001: "1.0E-4"},
        "double",
    )


def test_portable_draw_matches_md5_prefix(spark):
    cases = {
        key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in (0, -5, 2**40)
    }
    assert_function_results(spark, lambda key: portable_draw(key, 42), cases, "bigint")


def test_fine_draw_is_uniform_and_exceeds_32_bit_resolution(spark):
    draws = evaluate(spark, lambda key: fine_draw(key, 42), range(10_000), "bigint")
    bin_counts = Counter(int(draw * 10) for draw in draws)
    assert sorted(bin_counts) == list(range(10)) and all(
        880 < count < 1120 for count in bin_counts.values()
    )
    assert not any((draw * 2**32).is_integer() for draw in draws)


def test_utc_day_and_month_ignore_session_time_zone(spark):
    with temporarily(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_function_results(
            spark,
            utc_day,
            {parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31), None: None},
            "timestamp",
        )
        assert_function_results(
            spark,
            utc_month,
            {parse_utc("2025-01-31 23:59"): date(2025, 1, 1)},
            "timestamp",
        )


def test_is_valid_vector_requires_finite_values_and_matching_dimension(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, None],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    actual = evaluate(
        spark,
        lambda vector: is_valid_vector(vector, 2),
        [[1.0, -1e308], *invalid],
        "array<double>",
    )
    assert actual == [True] + [False] * len(invalid)


def test_squared_distance(spark):
    def squared_distance_to_reference(vector):
        return squared_distance(vector, lit([1.0, 2.0]))

    assert evaluate(
        spark,
        squared_distance_to_reference,
        [[4.0, 6.0], [1.0, 2.0], None],
        "array<double>",
    ) == [25.0, 0.0, None]
    with pytest.raises(Exception, match="equal length"):
        evaluate(spark, squared_distance_to_reference, [[1.0]], "array<double>")
