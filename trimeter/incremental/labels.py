"""Incrementally maintained current label for each point in each clustering run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from trimeter.incremental.loads import IncrementalTable
from trimeter.operators.clustering.runs import latest_label
from trimeter.sinks.tables import MergedTable


class CurrentLabels(IncrementalTable):
    """Tracks the latest label per run and point, when it was first labelled, and whether it was ever ``relabelled``.

    Null labels are ignored. The result does not depend on load order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.result = MergedTable(spark, folder, self._standing)

    def _update(self, df: DataFrame, load_id: str) -> None:
        labels = df.filter(col("cluster_id").isNotNull()).select(
            "run_id", "point_id", "cluster_id", "labelled_at"
        )
        history_columns = {
            "first_labelled_at": col("labelled_at"),
            "relabelled": lit(False),
        }
        self.result.merge(labels.withColumns(history_columns), load_id)

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        latest_labels = df.groupBy("point_id", "run_id").agg(
            latest_label().alias("cluster_id"),
            F.max("labelled_at").alias("labelled_at"),
            F.min("first_labelled_at").alias("first_labelled_at"),
            (
                bool_or("relabelled") | (F.min("cluster_id") != F.max("cluster_id"))
            ).alias("relabelled"),
        )
        return latest_labels.select(*df.columns)
