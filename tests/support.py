"""Helpers for comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from trimeter.settings import MAX_BROADCAST_VALUES, ROWS_PER_SALT_BUCKET
from trimeter.sources.tables import SCHEMAS, table_path

# Force large-scale query plans on small tables: nothing qualifies for broadcast, and most keys count as hot.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_VALUES.key: 0,
    ROWS_PER_SALT_BUCKET.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def parametrize_tables(*fixtures: str):
    """Run a test once per named dataset fixture, passed to the test as ``tables``."""
    return pytest.mark.parametrize("tables", fixtures, indirect=True)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows: list[tuple], schema: str):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_table(path: Path, rows: list[tuple], schema: str) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_bytes_read(spark) -> int:
    """Return the total bytes a local session, including its tasks, has read from files so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@contextmanager
def task_metrics(spark, folder: Path):
    """Yield a list that is filled on exit with the metrics of the block's tasks, read from an event log in ``folder``."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as lines:
        tasks += [
            event["Task Metrics"]
            for event in map(json.loads, lines)
            if "Task Metrics" in event
        ]


def get_shuffle_write_total(tasks: list[dict], unit: str) -> int:
    """Return the total shuffle write of the tasks, where ``unit`` is ``Bytes`` or ``Records``."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


def get_rows_read(tasks: list[dict]) -> int:
    """Return the total number of rows the tasks read from files."""
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets. Doubles may differ by ``tolerance``, absolute or relative."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_order)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def is_near_quantile(estimate: float, values: list[float], quantile: float) -> bool:
    """Return whether the estimate's rank among the values is within one percentile of the target quantile."""
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n + 1), n)
    return (
        sorted_values[min_rank - 1] - 1e-7
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-7
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                db.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
                )
        return db.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected)


def _order(row) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot change how rows are paired."""
    exact_values = [
        (value is None, str(value)) for value in row if not _contains_float(value)
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(x, y, tolerance) for x, y in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
