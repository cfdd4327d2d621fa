"""Tests for sessions, drift alarms, bursts, anomalies, label audits and scatter rollups against hand-computed and brute-force results."""

import random
import statistics
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    parse_utc,
    write_table,
)
from trimeter import cli
from trimeter.operators.clustering.points import usable_points
from trimeter.operators.clustering.scatter import moments_rollup, scatter_rollup
from trimeter.operators.ratings.anomalies import score_rating_anomalies
from trimeter.operators.ratings.bursts import BurstRule, mark_bursts
from trimeter.sinks.buckets import BucketedTable
from trimeter.sinks.tables import read_table
from trimeter.sources.tables import SCHEMAS, load_table
from trimeter.streaming.drift import DriftRule, StreamingDriftAlarms
from trimeter.streaming.sessions import StreamingRaterSessions

START = parse_utc("2025-03-01")
ONE_MICROSECOND = timedelta(microseconds=1)


def time_at_hour(hours: float):
    return START + timedelta(hours=hours)


def create_ratings_df(spark, rows: list[tuple]):
    """From (product, user, rating, time)."""
    return create_df(spark, [(*row, START) for row in rows], SCHEMAS["ratings"])


def reference_sessions(rows: list[tuple]) -> list[tuple]:
    sessions = []
    for row in sorted(rows, key=lambda row: (row[1], row[3])):
        if (
            not sessions
            or sessions[-1][-1][1] != row[1]
            or row[3] - sessions[-1][-1][3] > timedelta(minutes=30)
        ):
            sessions.append([])
        sessions[-1].append(row)
    return [
        (
            users[0],
            times[0],
            times[-1],
            len(ratings),
            len(set(products)),
            statistics.fmean(ratings),
        )
        for products, users, ratings, times in (zip(*session) for session in sessions)
    ]


def test_late_ratings_create_extend_and_merge_closed_sessions(spark, tmp_path):
    batches = [
        [
            ("p", "u", 1.0, time_at_hour(0)),
            ("p", "u", 2.0, time_at_hour(1)),
            ("q", "u", 3.0, time_at_hour(2) + ONE_MICROSECOND),
            ("p", "v", 4.0, time_at_hour(1)),
        ],
        [("p", "u", 5.0, time_at_hour(100))],
        [
            ("p", "u", 3.0, time_at_hour(0.5)),
            ("q", "u", 4.0, time_at_hour(1.5)),
            ("p", "w", 1.0, time_at_hour(-9)),
            ("q", "v", 1.0, time_at_hour(1)),
        ],
        [],
        [("r", "u", 1.0, time_at_hour(2)), ("p", "u", 5.0, time_at_hour(100))]
        + [("p", "u", 2.0, time_at_hour(92 + step / 2)) for step in range(16)],
    ]
    for batch_number, rows in enumerate(batches, 1):
        table = StreamingRaterSessions(spark, str(tmp_path))
        table.apply(create_ratings_df(spark, rows), f"batch-{batch_number}")
        assert_same_rows(
            table.read(), reference_sessions(sum(batches[:batch_number], []))
        )
    assert (
        "u",
        time_at_hour(0),
        time_at_hour(2) + ONE_MICROSECOND,
        6,
        3,
        14 / 6,
    ) in collect_rows(table.read())
    assert collect_rows(
        table.open_sessions().select("started_at", "ended_at", "n_ratings")
    ) == [(time_at_hour(92), time_at_hour(100), 18)]


def test_sessions_count_duplicates_and_skip_invalid_rows_regardless_of_skew(
    spark, tmp_path, either_plan
):
    invalid_rows = [
        (None, "u", 1.0, time_at_hour(0)),
        ("p", None, 1.0, time_at_hour(0)),
        ("p", "u", None, time_at_hour(0)),
        ("p", "u", 1.0, None),
    ]
    batches = [
        [],
        [(product, "u", 2.0, time_at_hour(0)) for product in "pqrs"]
        + [("", "", 1.0, time_at_hour(0)), ("p", "v", 3.0, time_at_hour(50))] * 2,
        # A single late rating reopens enough session state to make its user a hot key.
        [
            ("p", "u", 5.0, time_at_hour(0.5)),
            ("", "", 4.0, time_at_hour(-0.5)),
            ("p", "v", 3.0, time_at_hour(50)),
        ],
    ]
    table = StreamingRaterSessions(spark, str(tmp_path))
    for batch_number, rows in enumerate(batches):
        table.apply(
            create_ratings_df(spark, rows + invalid_rows), f"batch-{batch_number}"
        )
    assert_same_rows(table.read(), reference_sessions(sum(batches, [])))


def test_on_time_ratings_keep_state_bounded_and_skip_archive_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(BucketedTable, "look_up_unmerged")
    rng = random.Random(1)
    table = StreamingRaterSessions(spark, str(tmp_path), delay=timedelta(hours=1))
    all_rows = []
    for day in range(3):
        # One shared account is continuously active; every other user submits a single rating.
        rows = [
            (rng.choice("pqr"), "shared", 3.0, time_at_hour(24 * day + step / 10))
            for step in range(240)
        ]
        rows += [
            ("p", f"user-{day}-{hour}", 4.0, time_at_hour(24 * day + hour - 0.5))
            for hour in range(24)
        ]
        table.apply(create_ratings_df(spark, rows), f"day-{day}")
        all_rows += rows
        assert read_table(spark, f"{tmp_path}/state").filter("is_open").count() == 3 + 1
    assert_same_rows(table.read(), reference_sessions(all_rows))


def reference_alarms(points: list[tuple], min_baseline: int) -> list[tuple]:
    results = []
    for label in {point[2] for point in points}:
        cluster_points = sorted(
            (time.date(), vector)
            for _, vector, point_label, time in points
            if point_label == label
        )
        baseline = np.empty((0, 2))
        for day, group in groupby(cluster_points, lambda point: point[0]):
            vectors = np.array([vector for _, vector in group]) - cluster_points[0][1]
            shift = None
            alarm = False
            if len(baseline):
                shift = float(
                    np.square(vectors.mean(axis=0) - baseline.mean(axis=0)).sum()
                )
                threshold = (
                    9
                    * baseline.var(axis=0).sum()
                    * (1 / len(vectors) + 1 / len(baseline))
                    + 1e-12
                )
                alarm = bool(len(baseline) >= min_baseline and shift > threshold)
            results.append((label, day, len(vectors), len(baseline), shift, alarm))
            baseline = vectors if alarm else np.vstack([baseline, vectors])
    return results


def test_late_points_raise_and_retract_alarms_across_restarts(spark, tmp_path):
    rng = np.random.default_rng(2)

    def generate_points(label: int, day: int, x: float, n_points: int) -> list[tuple]:
        return [
            (
                0,
                (rng.normal(size=2) + [1e9 + x, 0]).tolist(),
                label,
                time_at_hour(24 * day),
            )
            for _ in range(n_points)
        ]

    constant_points = [
        (0, [0.1, 0.7], 2, time_at_hour(24 * day))
        for day in range(3)
        for _ in range(25)
    ]
    batches = [
        (
            generate_points(1, 0, 0, 10)
            + generate_points(1, 2, 5, 10)
            + generate_points(1, 3, 9, 10)
            + constant_points,
            [3],
        ),
        (generate_points(1, 1, 0, 15) + constant_points, [2]),
        (generate_points(1, 2, -5, 10) + generate_points(1, 3, -9, 10), []),
    ]
    all_points, schema = [], SCHEMAS["map_points"]
    for batch_number, (points, alarm_days) in enumerate(batches):
        write_table(tmp_path / "inbox" / str(batch_number), points, schema)
        table = StreamingDriftAlarms(
            spark, f"{tmp_path}/alarms", 2, DriftRule(min_baseline=20)
        )
        actual = collect_rows(
            table.catch_up(
                spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"),
                partitions=2,
            )
        )
        assert_same_rows(
            actual, reference_alarms(all_points := all_points + points, 20)
        )
        assert [
            (day - START.date()).days for _, day, *_, alarm in actual if alarm
        ] == alarm_days


def test_timeout_reports_inactive_clusters_and_retains_state(spark, tmp_path):
    # Each batch lists the (label, day) of its points and the (label, last day) of the clusters inactive after it.
    batches = [
        ([(1, 0), (2, 0), (2, 4)], []),
        ([(1, 1)], [(2, 4)]),
        ([(3, 0)], [(1, 1), (2, 4)]),
    ]
    batches += [([(1, 2), (2, 1)], [(3, 0)])]
    all_points, schema = [], SCHEMAS["map_points"]
    for batch_number, (label_days, expected_inactive) in enumerate(batches):
        points = [
            (0, [float(day), 0.5], label, time_at_hour(24 * day))
            for label, day in label_days
        ]
        write_table(tmp_path / "inbox" / str(batch_number), points, schema)
        table = StreamingDriftAlarms(
            spark, f"{tmp_path}/alarms", 2, silent_after=timedelta(milliseconds=1)
        )
        result_df = table.catch_up(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"), partitions=1
        )
        assert_same_rows(
            result_df, reference_alarms(all_points := all_points + points, 30)
        )
        assert_same_rows(
            table.silent_clusters(),
            [
                (label, time_at_hour(24 * day).date())
                for label, day in expected_inactive
            ],
        )


def test_bursts_match_brute_force_window_scan(spark, either_plan):
    rng, window = random.Random(3), timedelta(hours=6)
    hours = [
        rng.choice([50, rng.randrange(240), rng.randrange(240), rng.randrange(9)])
        for _ in range(300)
    ]
    rows = [(rng.choice("aaaabbcd"), "u", 3.0, time_at_hour(hour)) for hour in hours]
    expected = []
    for product in "abcd":
        times, bursts = sorted(row[3] for row in rows if row[0] == product), []
        for time in times:
            if (
                n := sum(time <= other <= time + window for other in times)
            ) >= 3 and n >= 0.4 * len(times) / 10:
                bursts.append(
                    (
                        bursts.pop()[0] if bursts and time <= bursts[-1][1] else time,
                        time + window,
                    )
                )
        expected += [
            (
                product,
                time,
                next((start for start, end in bursts if start <= time <= end), None),
            )
            for time in times
        ]
    marked_df = mark_bursts(create_ratings_df(spark, rows), BurstRule(window, 3, 0.4))
    assert_same_rows(marked_df.select("product_id", "rated_at", "started_at"), expected)
    assert len({(product, start) for product, _, start in expected}) > 12


def test_burst_job_merges_adjacent_windows_and_marks_every_rating(
    spark, tmp_path, capsys
):
    times = [
        time_at_hour(0),
        time_at_hour(0),
        time_at_hour(2),
        time_at_hour(2),
        time_at_hour(4),
        time_at_hour(6) + ONE_MICROSECOND,
        time_at_hour(30),
        time_at_hour(32),
    ]
    rows = [
        ("p", "uv"[i % 2], 5.0 if i < 2 else 1.0, time, START)
        for i, time in enumerate(times)
    ]
    write_table(
        tmp_path / "ratings", rows + [("p", "u", 1.0, None, START)], SCHEMAS["ratings"]
    )
    rule_options = "--window 2 --min-ratings 2 --rate-multiple 0.5"
    cli.main(
        f"rating-bursts {tmp_path}/ratings {rule_options} --output {tmp_path}/out".split()
    )
    assert (
        capsys.readouterr().out
        == "Bursts = 2\nProducts with a burst = 1\nRatings in bursts = 7\n"
    )
    expected_bursts = [
        ("p", time_at_hour(0), time_at_hour(4), 5, 2, 0.6, -1.0),
        ("p", time_at_hour(30), time_at_hour(32), 2, 2, -1.0, -1.0),
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/out/bursts"), expected_bursts)
    marked_df = read_table(spark, f"{tmp_path}/out/ratings").select(
        "rated_at", "started_at"
    )
    assert_same_rows(
        marked_df,
        list(zip(times, [time_at_hour(0)] * 5 + [None] + [time_at_hour(30)] * 2)),
    )


def test_anomaly_lookback_spans_thirty_days_and_excludes_same_timestamp(spark):
    ratings = [
        (1.0, time_at_hour(0)),
        (3.0, time_at_hour(0)),
        (5.0, time_at_hour(720)),
        (3.0, time_at_hour(720) + ONE_MICROSECOND),
    ]
    result_df = score_rating_anomalies(
        create_ratings_df(spark, [("p", "u", *row) for row in ratings])
    )
    expected = [
        (-2.0, 0, None, None),
        (0.0, 0, None, None),
        (2.0, 2, -1.0, 3.0),
        (0.0, 1, 2.0, None),
    ]
    assert_same_rows(
        result_df.select("norm_rating", "n_history", "level", "anomaly"), expected
    )


def test_label_audit_accepts_custom_baseline_and_has_no_lookahead(
    spark, tmp_path, capsys
):
    # Maps each (run, label, hour) to the expected (label, timestamp) from the baseline run.
    cases = {
        (1, 4, 0): (None, None),
        (2, 5, 1): (4, time_at_hour(1)),
        (2, 4, 1): (4, time_at_hour(1)),
        (2, None, 2): (4, time_at_hour(1)),
        (1, 4, 3): (4, time_at_hour(1)),
        (2, 9, 4): (9, time_at_hour(4)),
    }
    write_table(
        tmp_path / "log",
        [(7, run, label, time_at_hour(hour)) for run, label, hour in cases],
        SCHEMAS["run_labels"],
    )
    cli.main(
        f"audit-labels {tmp_path}/log --baseline-run 2 --output {tmp_path}/out".split()
    )
    assert [line.split()[-1] for line in capsys.readouterr().out.splitlines()] == [
        "6",
        "5",
        "3",
    ]
    expected = [
        (7, run, label, time_at_hour(hour), *match)
        for (run, label, hour), match in cases.items()
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/out/audit"), expected)


@pytest.mark.parametrize("offset, dimension", [(0.0, 1), (1e12, 6)])
def test_rollup_distinguishes_null_period_from_subtotal(
    spark, either_plan, offset, dimension
):
    rows = [
        (0, 1, time_at_hour(0)),
        (2, 1, time_at_hour(0)),
        (7, 2, time_at_hour(0)),
        (9, 2, time_at_hour(24)),
        (1, 1, None),
    ]
    points_df = create_df(
        spark,
        [(0, [offset + x] + [offset] * (dimension - 1), *rest) for x, *rest in rows],
        SCHEMAS["map_points"],
    )
    first_day = date(2025, 3, 1)
    single_point_stats = (1, 1, 0.0, 0.0, None)
    expected = [
        ("day", first_day, 3, 2, 2.0, 24.0, 12.0),
        ("day", date(2025, 3, 2), *single_point_stats),
        ("day", None, *single_point_stats),
    ]
    expected += [
        ("month", first_day, 4, 2, 4.0, 49.0, 24.5),
        ("month", None, *single_point_stats),
        ("all", None, 5, 2, 4.0, 58.8, 44.1),
    ]
    assert_same_rows(scatter_rollup(points_df), expected)


def test_rollup_scans_once_and_aggregates_by_day_before_expand(spark, sample_dir):
    plan = get_physical_plan(
        moments_rollup(
            usable_points(load_table(spark, sample_dir, "map_points"), 2), "observed_at"
        )
    )
    assert (
        plan.count("FileScan") == 1 and "HashAggregate" in plan.partition("Expand")[2]
    )
