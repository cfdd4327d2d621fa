"""Test as-of joins, range joins and sliding window frames against brute force, including ties and skewed keys."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
    parse_utc,
)
from trimeter.plans.as_of import join_as_of
from trimeter.plans.frames import (
    RangeFrame,
    aggregate_frames,
    add_frame_counts,
    add_frame_moments,
)
from trimeter.plans.intervals import range_join, merge_intervals, with_merged_spans
from trimeter.settings import temporarily

ROWS_SCHEMA = "key string, time long, number int"
ENTRIES_SCHEMA = "key string, label int, given long"
INTERVALS_SCHEMA = "key string, start long, end long"


def generate_skewed_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate rows where about half share a hot key and many share a time, plus duplicates of the first ten."""
    rng = random.Random(seed)
    times = [
        rng.choice([7, rng.randrange(-60, 60), rng.randrange(-60, 60)])
        for _ in range(n_rows)
    ]
    rows = [(rng.choice("aaaabcde"), time, number) for number, time in enumerate(times)]
    return rows + rows[:10]


def create_hot_key_df(spark, n_rows: int = 200_000):
    return spark.range(0, n_rows, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS time"
    )


@pytest.fixture(params=[1, 12], ids=["few_cuts", "many_cuts"])
def any_cuts(request, monkeypatch):
    monkeypatch.setattr(
        "trimeter.plans.running.fixed_partitions_for", lambda _: request.param
    )


@pytest.mark.parametrize(
    "direction, with_ties, tolerance",
    [("backward", True, None), ("forward", True, 3), ("nearest", False, 5)],
)
def test_as_of_join_matches_brute_force(
    spark, any_cuts, direction, with_ties, tolerance
):
    rows = generate_skewed_rows(1, 300) + [
        (None, 7, -1),
        ("a", None, -2),
        ("alone", 7, -3),
    ]
    entries = [
        (key, number % 4, time) for key, time, number in generate_skewed_rows(2, 60)
    ] + [(None, 9, 7), ("a", 9, None)]

    def find_match(key: str | None, time: int | None) -> tuple:
        candidates = [
            entry[1:]
            for entry in entries
            if entry[0] == key and None not in (key, time, entry[2])
        ]
        signs = {"backward": [-1], "forward": [1], "nearest": [-1, 1]}[direction] + [
            0
        ] * with_ties
        ranked = [
            (abs(ts - time), ts, label)
            for label, ts in candidates
            if (ts > time) - (ts < time) in signs
        ]
        _, ts, label = min(
            (row for row in ranked if row[0] <= (tolerance or 999)), default=(None,) * 3
        )
        return label, ts

    input_dfs = create_df(spark, rows, ROWS_SCHEMA), create_df(
        spark, entries, ENTRIES_SCHEMA
    )
    result_df = join_as_of(
        *input_dfs, ["key"], "time", "given", direction, with_ties, tolerance
    )
    assert_same_rows(result_df, [(*row, *find_match(*row[:2])) for row in rows])


def test_as_of_join_supports_timestamps_dates_and_composite_keys(spark):
    noon = parse_utc("2025-03-02 12:00")
    left_df = create_df(
        spark, [("a", 1, noon), ("a", 2, noon)], "key string, shop int, time timestamp"
    )
    prices = [
        ("a", 1, date(2025, 3, 2)),
        ("a", 1, date(2025, 3, 3)),
        ("a", 2, date(2025, 3, 1)),
    ]
    right_df = create_df(spark, prices, "key string, shop int, since date")
    result_df = join_as_of(
        left_df,
        right_df,
        ["key", "shop"],
        "time",
        "since",
        tolerance=timedelta(hours=12),
    )
    assert_same_rows(
        result_df, [("a", 1, noon, date(2025, 3, 2)), ("a", 2, noon, None)]
    )
    with pytest.raises(ValueError, match="both tables have shop"):
        join_as_of(left_df, right_df, ["key"], "time", "since")


def test_as_of_join_forward_fills_across_partitions_of_hot_key(spark):
    entries_df = create_df(spark, [(0, 10), (0, 150_000)], "key long, given long")
    result_df = join_as_of(
        create_hot_key_df(spark), entries_df, ["key"], "time", "given"
    )
    assert_same_rows(
        result_df.groupBy("given").count(),
        [(None, 100_005), (10, 74_995), (150_000, 25_000)],
    )
    assert largest_partition_share(result_df) < 0.35
    assert "SortMergeJoin" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_range_join_returns_each_match_once(spark, either_plan, how):
    rng = random.Random(3)
    rows = generate_skewed_rows(4, 200) + [
        (None, 7, -1),
        ("a", None, -2),
        ("b", 2**63 - 1, -3),
        ("a", -999, -4),
    ]
    lengths = [0, 0, 1, 3, 14, 15, 16, 40, 300]
    intervals = [
        (key, time, time + rng.choice(lengths))
        for key, time, _ in generate_skewed_rows(5, 20)
        if key != "e"
    ]
    intervals += [
        ("b", -(2**63), 2**63 - 1),
        ("a", 9, 8),
        ("a", None, 50),
        (None, 0, 9),
    ]

    expected = []
    for key, time, number in rows:
        candidates = [
            span
            for span_key, *span in intervals
            if span_key == key and None not in (key, time, *span)
        ]
        matches = [
            (start, end) for start, end in candidates if start <= time <= end
        ] or [(None, None)] * (how == "left")
        expected += [(key, time, number, *span) for span in matches]
    input_dfs = create_df(spark, rows, ROWS_SCHEMA), create_df(
        spark, intervals, INTERVALS_SCHEMA
    )
    result_df = range_join(*input_dfs, ["key"], "time", "start", "end", how)
    assert_same_rows(result_df, expected)
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_range_join_avoids_skew_on_hot_key_with_mixed_interval_lengths(spark):
    short_intervals_df = spark.range(0, 200_000, 4).selectExpr(
        "0L AS key", "id AS start", "id + 1 AS end"
    )
    intervals_df = short_intervals_df.union(spark.sql("SELECT 0L, 0L, 1000000000L"))
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporarily(spark, shuffle_conf):
        result_df = range_join(
            create_hot_key_df(spark), intervals_df, ["key"], "time", "start", "end"
        )
        assert_same_rows(
            result_df.groupBy(expr("end - start")).count(),
            [(1, 50_000), (1_000_000_000, 100_000)],
        )
        assert largest_partition_share(result_df) < 0.35


@pytest.mark.parametrize("gap", [0, 3])
def test_intervals_merge_transitively(spark, either_plan, gap):
    intervals = [
        (key, time, time + [0, 0, 1, 9][number % 4])
        for key, time, number in generate_skewed_rows(6, 70)
    ]
    spans = []
    for key, start, end in sorted(intervals):
        if spans and spans[-1][0] == key and start - spans[-1][2] <= gap:
            start = spans[-1][1]
            end = max(end, spans.pop()[2])
        spans.append((key, start, end))
    args = create_df(spark, intervals, INTERVALS_SCHEMA), ["key"], "start", "end", gap
    assert_same_rows(merge_intervals(*args), spans)
    candidates = [
        (*row, span_start, span_end)
        for row in intervals
        for key, span_start, span_end in spans
        if key == row[0]
    ]
    assert_same_rows(
        with_merged_spans(*args),
        [row for row in candidates if row[3] <= row[1] <= row[4]],
    )


@pytest.mark.parametrize(
    "span",
    [RangeFrame(10, with_ties=False), RangeFrame(1), RangeFrame(25, ahead=True)],
    ids=str,
)
def test_frame_aggregates_match_brute_force(spark, any_cuts, span):
    rows, expected = generate_skewed_rows(7, 300), []
    for key, time, number in rows:
        distances = (
            (ts - time if span.ahead else time - ts, value)
            for row_key, ts, value in rows
            if row_key == key
        )
        values = [
            value
            for distance, value in distances
            if (0 if span.with_ties else 1) <= distance <= span.width
        ]
        stats = (
            (statistics.fmean(values), float(statistics.pvariance(values)), max(values))
            if values
            else [None] * 3
        )
        expected.append((key, time, number, len(values), *stats))
    args = create_df(spark, rows, ROWS_SCHEMA), ["key"], "time", span
    assert_same_rows(add_frame_moments(*args, "number"), [row[:-1] for row in expected])
    max_df = aggregate_frames(*args, {"greatest": (F.max, col("number"))}, ["number"])
    assert_same_rows(max_df, [(*row[:3], row[-1]) for row in expected])


def test_frame_variance_is_numerically_stable_for_close_values_after_outlier(spark):
    values = [1e15, 0.0, 900.0001, 900.0002, 900.0004, 7.0]
    df = create_df(
        spark,
        [("a", *row) for row in enumerate(values)],
        "key string, time long, value double",
    )
    last_row = (
        add_frame_moments(df, ["key"], "time", RangeFrame(3, with_ties=False), "value")
        .filter("time = 5")
        .first()
    )
    assert last_row.frame_variance == pytest.approx(
        statistics.pvariance(values[2:5]), rel=1e-7, abs=0
    )


def test_wide_frames_on_hot_key_run_in_linear_time_without_skew(spark):
    counts_df = add_frame_counts(
        create_hot_key_df(spark, 400_000), ["key"], "time", RangeFrame(300_000)
    )
    assert counts_df.filter(
        "frame_count != if(key = 0, least(time, 300000) div 2 + 1, 1)"
    ).isEmpty()
    assert largest_partition_share(counts_df) < 0.3
