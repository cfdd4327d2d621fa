"""All test texts are synthetic, including the repeated sequences."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    thorough_settings,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from trimeter.llm import periodic_runs as module
from trimeter.llm.periodic_runs import collapse_runs, find_runs, detect_periodic_runs
from trimeter.llm.queries import periodic_run_report


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Find periodic runs by brute force, checking every period at every position."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            group_size = len(list(group))
            if is_equal and group_size + period >= max(min_words, min_repeats * period):
                segment = words[start : start + group_size + period]
                if all(
                    segment[shift:] != segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, len(segment), period))
            start += group_size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    most_repeated = max(runs, key=lambda run: run[1] / run[2], default=(None,) * 3)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (
        len(runs),
        *most_repeated,
        1000 * most_repeated[1] // most_repeated[2] if runs else None,
        *digests,
    )


def find_runs_in_texts(
    *texts: list[int], min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    codes = np.array(sum(texts, []), np.int32)
    offsets = np.cumsum([0, *map(len, texts)])
    return list(map(tuple, find_runs(codes, offsets, min_repeats, min_words).tolist()))


def repetition_strategy(patterns: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(st.tuples(patterns, st.integers(1, 5)), max_size=3).map(
        lambda pairs: sum((pattern * n for pattern, n in pairs), [])
    )


nested_repetitions = repetition_strategy(
    repetition_strategy(st.lists(st.integers(0, 2), min_size=1, max_size=5))
)


@thorough_settings
@given(
    nested_repetitions,
    st.sampled_from([1, 2, 8]),
    st.sampled_from([(4, 6), (4, 1), (5, 30)]),
)
def test_find_runs_matches_reference(words, first_scale, thresholds):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "FIRST_SCALE", first_scale)
        assert find_runs_in_texts(
            words, min_repeats=thresholds[0], min_words=thresholds[1]
        ) == reference_runs(words, *thresholds)


@pytest.mark.parametrize("n_letters", [2, 1000])
def test_minimum_run_length_boundary_for_each_period(n_letters):
    rng = random.Random(n_letters)
    for period in range(2, 140):
        minimal_run = [
            *(rng.randrange(n_letters) for _ in range(period - 1)),
            n_letters,
        ] * 4
        prefix, suffix = (
            [n_letters + 1 + i for i in range(rng.choice([0, 1, 50]))] for _ in range(2)
        )
        assert (len(prefix), 4 * period, period) in find_runs_in_texts(
            prefix + minimal_run + suffix
        )
        assert period not in [
            run[2] for run in find_runs_in_texts(prefix + minimal_run[1:] + suffix)
        ]


def test_near_periodic_fibonacci_and_thue_morse_sequences():
    previous = [0]
    fibonacci = [0, 1]
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert find_runs_in_texts(fibonacci) == find_runs_in_texts(thue_morse) == []
    assert find_runs_in_texts(previous * 4 + fibonacci) == reference_runs(
        previous * 4 + fibonacci
    )
    assert (0, 8192, 2048) in find_runs_in_texts(thue_morse * 4)


def test_runs_do_not_cross_text_boundaries():
    pattern = list(range(20))
    assert find_runs_in_texts(
        [7] * 5, [7] * 5, pattern * 3, [], pattern * 4, pattern
    ) == [(70, 80, 20)]


def test_finds_runs_in_million_word_input():
    long_pattern = list(range(1, 100_001))
    assert find_runs_in_texts([0] * 500_000 + long_pattern * 5) == [
        (0, 500_000, 1),
        (500_000, 500_000, 100_000),
    ]


def test_runs_and_collapsed_text_match_known_values(spark):
    text = "Say:\tno no no no no no\n\nthen é b  é b é b\né b é end\n"
    ((_, n_words, runs, collapsed),) = collect_rows(
        detect_periodic_runs(documents(spark, [(1, text)]))
    )
    assert runs == [
        {"start": 1, "length": 6, "period": 1},
        {"start": 8, "length": 9, "period": 2},
    ]
    assert (n_words, collapsed) == (18, "Say:\tno\n\nthen é b end\n")


def test_collapses_runs_and_preserves_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, f"{generate_prose(1)} " * 300)]
    docs = documents(spark, rows, clashing=True)
    collapsed = [text for _, text in EDGE_CASE_ROWS] + [f"{generate_prose(1)} "]
    expected = [
        (doc_id, new, "en", "web", len(old or ""), *CONFLICTING_COLUMN_NAMES)
        for (doc_id, old), new in zip(rows, collapsed)
    ]
    assert_same_rows(collapse_runs(docs), expected)
    result_df = detect_periodic_runs(docs).selectExpr(
        "doc_id", "size(runs)", "collapsed"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, int(old != new), new or "")
            for (doc_id, old), new in zip(rows, collapsed)
        ],
    )


def test_report_matches_reference_without_shuffle(spark):
    texts = [
        None,
        "",
        " a\t" * 5,
        "a " * 8 + "b c " * 8,
        "\n" + ("x y " * 4 + "z\r\n") * 5,
        generate_prose(3) + " ha" * 7,
    ]
    report_df = periodic_run_report(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        report_df,
        [
            (doc_id, *reference_report((text or "").split()))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "Exchange" not in get_physical_plan(report_df)


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert (
        detect_periodic_runs(documents(spark, [])).collect()
        == collapse_runs(documents(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="min_repeats"):
        detect_periodic_runs(documents(spark, []), min_repeats=3)
