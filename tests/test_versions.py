"""Test version histories, temporal joins and interval overlap joins against brute force, including ties and skewed keys."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
    parse_utc,
    write_table,
)
from trimeter import cli
from trimeter.plans.intervals import join_overlapping_intervals
from trimeter.plans.versions import join_versions, build_version_history
from trimeter.sources.tables import SCHEMAS


def generate_skewed_log(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    log = [
        (rng.choice("aaaabc"), rng.choice([1, 1, 2, None]), rng.randrange(-40, 40))
        for _ in range(150)
    ]
    return log + log[:9] + [(None, 1, 5), ("a", 3, None)]


def reference_versions(log: list[tuple]) -> list[tuple]:
    versions = []
    for key, time in sorted(
        {(key, time) for key, _, time in log if None not in (key, time)}
    ):
        state = min(
            (row[1] for row in log if (row[0], row[2]) == (key, time)),
            key=lambda value: value or 0,
        )
        if versions and versions[-1][0] == key:
            if versions[-1][1] == state:
                continue
            versions[-1] = (*versions[-1][:3], time)
        versions.append((key, state, time, None))
    return versions


def test_version_history_matches_brute_force(spark):
    result_df = build_version_history(
        create_df(spark, generate_skewed_log(1), "key string, state int, time long"),
        ["key"],
        "time",
    )
    assert_same_rows(result_df, reference_versions(generate_skewed_log(1)))


def test_version_history_rejects_log_without_value_columns(spark):
    with pytest.raises(ValueError, match="needs a column"):
        build_version_history(
            create_df(spark, [], "key string, time long"), ["key"], "time"
        )


def test_hot_key_history_avoids_skew_and_cartesian_join(spark, tmp_path):
    log_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "0 AS key", "id div 3 % 2 AS state", "id AS time"
    )
    history_df = build_version_history(log_df, ["key"], "time")
    history_df.write.parquet(f"{tmp_path}/versions")
    stored_df = spark.read.parquet(f"{tmp_path}/versions")
    lengths_df = (
        stored_df.selectExpr("valid_to - valid_from AS length")
        .groupBy("length")
        .count()
    )
    assert_same_rows(lengths_df, [(3, 49_999), (None, 1)])
    shifted_df = stored_df.selectExpr(
        "key",
        "state AS other",
        "valid_from + 1 AS valid_from",
        "valid_to + 1 AS valid_to",
    )
    joined_df = join_versions(stored_df, shifted_df, ["key"])
    assert joined_df.count() == 99_999
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("trimeter.plans.running.fixed_partitions_for", lambda _: 8)
        assert (
            largest_partition_share(build_version_history(log_df, ["key"], "time"))
            < 0.35
        )


def test_join_versions_matches_brute_force(spark):
    left = reference_versions(generate_skewed_log(2))
    right = reference_versions(generate_skewed_log(3))
    horizon = 50

    def get_valid_times(version: tuple) -> set[int]:
        return set(range(version[2], horizon if version[3] is None else version[3]))

    expected = [
        (
            *left_row[:2],
            right_row[1],
            min(overlap),
            None if horizon - 1 in overlap else max(overlap) + 1,
        )
        for left_row in left
        for right_row in right
        if left_row[0] == right_row[0]
        and (overlap := get_valid_times(left_row) & get_valid_times(right_row))
    ]
    schema = "key string, {} int, valid_from long, valid_to long".format
    assert_same_rows(
        join_versions(
            create_df(spark, left, schema("x")),
            create_df(spark, right, schema("y")),
            ["key"],
        ),
        expected,
    )


def test_overlap_join_returns_each_pair_once(spark, either_plan):
    rng = random.Random(4)
    starts = [rng.choice([7, rng.randrange(-60, 60)]) for _ in range(60)]
    intervals = [
        (rng.choice("aaab"), start, start + rng.choice([0, 1, 15, 16, 300]))
        for start in starts
    ]
    edge_cases = [
        ("b", -(2**63), 2**63 - 1),
        ("a", 9, 8),
        ("a", 7, None),
        ("a", None, 7),
        (None, 0, 9),
    ]
    left = intervals[:35] + intervals[:3] + edge_cases
    right = intervals[25:] + edge_cases
    pairs = (
        (*left_row, *right_row[1:])
        for left_row in left
        for right_row in right
        if left_row[0] == right_row[0]
    )
    expected = [
        pair
        for pair in pairs
        if None not in pair and max(pair[1], pair[3]) <= min(pair[2], pair[4])
    ]
    input_dfs = create_df(spark, left, "key string, a long, b long"), create_df(
        spark, right, "key string, c long, d long"
    )
    assert_same_rows(
        join_overlapping_intervals(*input_dfs, ["key"], ("a", "b"), ("c", "d")),
        expected,
    )


def test_label_history_job_splits_period_when_either_run_changes_label(
    spark, tmp_path, capsys
):
    january, february, march, april = (
        parse_utc(f"2025-0{month}-01") for month in range(1, 5)
    )
    log = [
        (5, 2, 0, january),
        (5, 2, 1, march),
        (5, 1, 7, february),
        (5, 1, 7, march),
        (5, 1, 8, april),
    ]
    write_table(tmp_path / "log", log, SCHEMAS["run_labels"])
    cli.main(
        f"label-history {tmp_path}/log --baseline-run 2 --output {tmp_path}/out".split()
    )
    expected = [
        (1, 5, 7, 0, february, march),
        (1, 5, 7, 1, march, april),
        (1, 5, 8, 1, april, None),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/periods"), expected)
    assert (
        capsys.readouterr().out
        == "Labels that stand = 2\nLabels that were replaced = 2\nPeriods beside the baseline = 3\n"
    )
