"""Streaming change-point detection: flags the days on which a cluster's centroid drifts from its baseline.

Each day's alarm depends on earlier alarms, so a late point can raise or retract any later one. Each cluster therefore
keeps all its daily moments in Spark's state store and re-evaluates them when one changes. State grows with the number
of days, not points. Late data is always accepted, so a timeout never evicts state; it only marks the cluster as idle,
which cannot be detected from incoming rows.

Tasks pre-aggregate points into moments before the shuffle, so even the largest cluster gets only a few rows per task.
A moments row holds the point count, the sum of squared errors (SSE), an anchor point, and the mean as an offset from
that anchor, which preserves numerical precision far from the origin.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, max_by, unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trimeter.arguments import require_positive
from trimeter.functions.conditions import all_not_null
from trimeter.functions.dates import utc_day
from trimeter.functions.numbers import ZERO_TOLERANCE
from trimeter.operators.clustering.points import usable_points
from trimeter.plans.shipping import ship_package
from trimeter.sinks.tables import MergedTable
from trimeter.streaming.live import StreamingAggregateTable

IDLE_TIMEOUT = timedelta(days=1)

_DRIFT_RESULT_FIELDS = {
    "n_points": "long",
    "n_baseline": "long",
    "shift": "double",
    "alarm": "boolean",
}


@dataclass(frozen=True)
class DriftRule:
    """Thresholds for raising a drift alarm.

    A day's baseline is the cluster's earlier points, starting on the day of its last alarm. An alarm is raised if the
    baseline has at least ``min_baseline`` points and the day's mean is over ``sigmas`` standard errors from its mean.
    """

    min_baseline: int = 30
    sigmas: float = 3

    def __post_init__(self):
        require_positive(min_baseline=self.min_baseline)
        if not self.sigmas > 0:
            raise ValueError(f"sigmas must be positive, got {self.sigmas!r}")

    def judge(
        self, daily_moments: np.ndarray
    ) -> Iterator[tuple[int, int, float | None, bool]]:
        """Yield (n_points, n_baseline, shift, alarm) for each day, given a cluster's moments in date order."""
        baseline = daily_moments[0]
        yield int(baseline[0]), 0, None, False
        for current in daily_moments[1:]:
            stacked = np.stack([baseline, current])
            (n_baseline, n), (sse, _), anchors, offsets = _fields(stacked)
            shift = np.square(np.diff(anchors, axis=0) + np.diff(offsets, axis=0)).sum()
            threshold = (
                self.sigmas**2 * sse / n_baseline * (1 / n + 1 / n_baseline)
                + ZERO_TOLERANCE
            )
            alarm = bool(n_baseline >= self.min_baseline and shift > threshold)
            yield int(n), int(n_baseline), shift, alarm
            baseline = (
                current if alarm else _merge_moments(np.zeros(2, int), stacked)[1][0]
            )


class StreamingDriftAlarms(StreamingAggregateTable):
    """Maintains one row per cluster and UTC ``day`` of ``observed_at``, with ``n_points``, ``n_baseline``, the squared
    distance between the daily and baseline means (``shift``), and an ``alarm`` flag.

    Points without an integer label, a timestamp or a valid vector are ignored. A cluster that receives no points for
    ``silent_after`` (in processing time) is listed in ``silent_clusters`` until its next point arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimension: int,
        rule: DriftRule | None = None,
        silent_after: timedelta = IDLE_TIMEOUT,
    ):
        super().__init__(spark, folder)
        self._dimension = dimension
        self._rule = rule or DriftRule()
        self._timeout_ms = silent_after // timedelta(milliseconds=1)
        require_positive(silent_after=self._timeout_ms)
        self.result = self.totals = MergedTable(spark, f"{folder}/days", self._latest)

    def read(self) -> DataFrame:
        return self.result.read().select(
            "cluster_id", date_from_unix_date("day").alias("day"), *_DRIFT_RESULT_FIELDS
        )

    def silent_clusters(self) -> DataFrame:
        """Return ``cluster_id`` and ``last_day`` for the clusters that had timed out as of the latest batch."""
        return (
            self.result.read()
            .where("is_silent")
            .select("cluster_id", date_from_unix_date("day").alias("last_day"))
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        ship_package(self.spark)
        points_df = usable_points(stream_df, self._dimension).where(
            all_not_null("cluster_id", "observed_at")
        )
        dated_df = points_df.select(
            "cluster_id", unix_date(utc_day("observed_at")).alias("day"), "features"
        )
        key_ddl = f"cluster_id {stream_df.schema['cluster_id'].dataType.simpleString()}, day int"
        result_ddl = ", ".join(map(" ".join, _DRIFT_RESULT_FIELDS.items()))
        by_cluster = dated_df.mapInArrow(
            _compute_daily_moments, f"{key_ddl}, moments array<double>"
        ).groupBy("cluster_id")
        return by_cluster.applyInPandasWithState(
            partial(_update_drift_state, self._rule, self._timeout_ms),
            outputStructType=f"{key_ddl}, {result_ddl}, is_silent boolean, revision long",
            stateStructType="days array<int>, moments array<array<double>>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "revision").alias(name)
            for name in (*_DRIFT_RESULT_FIELDS, "is_silent")
        )
        return df.groupBy("cluster_id", "day").agg(
            *latest_values, F.max("revision").alias("revision")
        )


def _compute_daily_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys, moments = [], []
    for batch in filter(len, batches):
        points = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
        all_keys = np.vstack(
            [*keys, np.column_stack([batch["cluster_id"], batch["day"]])]
        )
        point_moments = np.column_stack(
            [np.ones(len(points)), np.zeros(len(points)), points, np.zeros_like(points)]
        )
        group_ids = (
            pd.factorize(all_keys[:, 0])[0] * len(all_keys)
            + pd.factorize(all_keys[:, 1])[0]
        )
        first_indices, merged_moments = _merge_moments(
            group_ids, np.vstack([*moments, point_moments])
        )
        keys = [all_keys[first_indices]]
        moments = [merged_moments]
    if keys:
        yield pa.record_batch(
            [*keys[0].T, list(moments[0])], schema=batch.schema
        ).rename_columns({"features": "moments"})


def _update_drift_state(
    rule: DriftRule,
    timeout_ms: int,
    key: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge new moments into a cluster's state and emit the results from the earliest changed day onward.

    The last day already in the state is always re-emitted, because that row carries the cluster's ``is_silent`` flag.
    """
    days, moments = map(np.array, state.getOption or ([], []))
    emit_from = days[-1] if len(days) else np.inf
    for pdf in filter(len, arrivals):
        days = np.array([*days, *pdf["day"]])
        first_indices, moments = _merge_moments(
            days, np.vstack([*moments, *pdf["moments"]])
        )
        days = days[first_indices]
        emit_from = min(emit_from, pdf["day"].min())
    if not state.hasTimedOut:
        state.update((days.tolist(), moments.tolist()))
        state.setTimeoutDuration(timeout_ms)
    result_pdf = pd.DataFrame(rule.judge(moments), columns=list(_DRIFT_RESULT_FIELDS))
    revision = 2 * result_pdf["n_points"].sum() + state.hasTimedOut
    yield result_pdf.assign(
        cluster_id=key[0], day=days, is_silent=state.hasTimedOut, revision=revision
    )[days >= emit_from]


def _fields(moments: np.ndarray) -> tuple[np.ndarray, ...]:
    return moments[:, 0], moments[:, 1], *np.hsplit(moments[:, 2:], 2)


def _merge_moments(
    group_ids: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index and the merged moments of each group, in ascending order of group ID."""
    _, first_indices, group_ids = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    counts, sse, anchors, offsets = _fields(moments)
    means = anchors - anchors[first_indices][group_ids] + offsets
    group_sizes = np.bincount(group_ids, counts)
    group_means = np.column_stack(
        [np.bincount(group_ids, counts * axis) / group_sizes for axis in means.T]
    )
    group_sse = np.bincount(
        group_ids, sse + counts * np.square(means - group_means[group_ids]).sum(axis=1)
    )
    return first_indices, np.column_stack(
        [group_sizes, group_sse, anchors[first_indices], group_means]
    )
