"""Base class for incremental tables, and a helper for backfilling them month by month."""

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trimeter.functions.dates import utc_midnight, utc_month
from trimeter.sinks.files import list_dir, write_lines
from trimeter.sinks.tables import StoredTable


class IncrementalTable(ABC):
    """Base class for a result that is persisted in a directory and updated one load at a time.

    A load is considered applied once every underlying table has committed it, and each table skips loads it has already
    committed. Retrying a load after a failure at any point therefore completes it without double counting.
    """

    result: StoredTable

    def has_applied(self, load_id: str) -> bool:
        return load_id in self.result.loads

    def apply(self, df: DataFrame, load_id: str) -> None:
        """Apply ``df`` as the load ``load_id``. Idempotent: reapplying the same load is a no-op."""
        if not self.has_applied(load_id):
            self._update(df, load_id)

    def read(self) -> DataFrame:
        """Return the result of all loads applied so far."""
        return self.result.read()

    @abstractmethod
    def _update(self, df: DataFrame, load_id: str) -> None:
        """Commit the load to every table. Commit ``result`` last, unless ``has_applied`` also checks the others."""


def apply_monthly_loads(
    table: IncrementalTable, df: DataFrame, time_col: str, before: date | None = None
) -> DataFrame:
    """Apply each UTC month of ``time_col`` as one load, in chronological order, and return the resulting table.

    The load ID is the first day of the month, and months already applied are skipped. A month is never
    reprocessed, so if one is still receiving rows, pass its first day as ``before`` to exclude it. Raises
    ``RuntimeError`` if an applied month has since gained rows.
    """
    if before is not None:
        df = df.filter(col(time_col) < lit(utc_midnight(before.replace(day=1))))
    spark = df.sparkSession
    marker_dir = f"{table.result.path}/_months"
    recorded_counts = dict(name.split(".") for name in list_dir(spark, marker_dir))
    # Collects only one row per month to the driver.
    for month, n_rows in sorted(
        df.groupBy(utc_month(time_col).alias("month")).count().dropna().collect()
    ):
        load_id = month.isoformat()
        next_month = (month + timedelta(days=31)).replace(day=1)
        if not table.has_applied(load_id):
            write_lines(spark, f"{marker_dir}/{load_id}.{n_rows:020d}", [])
            in_month = (col(time_col) >= lit(utc_midnight(month))) & (
                col(time_col) < lit(utc_midnight(next_month))
            )
            table.apply(df.filter(in_month), load_id)
        elif n_rows > int(recorded_counts.get(load_id, n_rows)):
            raise RuntimeError(
                f"{load_id} has gained rows since it was applied; apply those as a load of their own"
            )
    if not table.result.loads:
        table.apply(df.limit(0), "empty")
    return table.read()
