"""Incrementally maintained word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trimeter.functions.dates import utc_month
from trimeter.incremental.loads import IncrementalTable
from trimeter.operators.text.counts import count_words_per_document
from trimeter.plans.partitions import repartition_small_input
from trimeter.sinks.tables import MergedTable


class WordCounts(IncrementalTable):
    """Tracks each word's count ``n``, document frequency ``n_documents``, and first and last ``arrived_at`` month.

    Only new documents are tokenized; earlier ones are never reread.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.result = MergedTable(spark, folder, self._add_up)

    def _update(self, df: DataFrame, load_id: str) -> None:
        month = utc_month("arrived_at")
        extra_cols = {"n_documents": lit(1), "first_load": month, "last_load": month}
        self.result.merge(
            count_words_per_document(
                repartition_small_input(df, "doc_id").withColumns(extra_cols),
                *extra_cols
            ),
            load_id,
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.sum("n_documents").alias("n_documents"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
