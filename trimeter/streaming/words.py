"""Streaming word count and corpus summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from trimeter.functions.numbers import integer_divide
from trimeter.functions.text import utf16_length, words
from trimeter.plans.scratch import cached
from trimeter.sinks.tables import MergedTable, StoredTable
from trimeter.streaming.live import (
    ROCKSDB_STATE_CONF,
    StreamingAggregateTable,
    aggregate_stream,
)


class StreamingWordCount(StreamingAggregateTable):
    """Maintain each word's count ``n`` and its first and last ``arrived_at``, plus a corpus summary per batch."""

    DEFAULT_SETTINGS = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = MergedTable(spark, f"{folder}/counts", self._latest)
        self.result = StoredTable(spark, f"{folder}/summaries")

    def read(self) -> DataFrame:
        return self.totals.read().filter(col("word").isNotNull())

    def summaries(self) -> DataFrame:
        """Return the document count, vocabulary size and average word length after each ``batch``."""
        n_words = col("n_distinct_words")
        total_length = col("total_length")
        average_cols = {
            "avg_word_length": integer_divide(total_length, n_words),
            "avg_word_length_exact": try_divide(total_length, n_words),
        }
        return self.result.read().withColumns(average_cols).drop("total_length")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        # Append a null sentinel word to each document so the same aggregation also counts documents.
        word = explode(
            array_append(words(col("text")), lit(None).cast("string"))
        ).alias("word")
        timestamp_aggs = F.min("arrived_at").alias("first_seen"), F.max(
            "arrived_at"
        ).alias("last_seen")
        return aggregate_stream(
            stream_df.select(word, "arrived_at"),
            ["word"],
            count("*").alias("n"),
            *timestamp_aggs,
        )

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert word counts and add new words to the previous summary, avoiding a scan of the stored vocabulary."""
        batch_number = len(self.result.loads) + 1
        with cached(batch_df):
            super()._update(batch_df.drop("is_new"), load_id)
            new_word = when(col("is_new"), col("word"))
            metrics_df = batch_df.select(
                when(isnull("word"), col("n")).alias("n_documents"),
                isnotnull(new_word).cast("long").alias("n_distinct_words"),
                utf16_length(new_word).alias("total_length"),
            )
            if self.result.loads:
                metrics_df = metrics_df.unionByName(
                    self.spark.read.parquet(
                        *self.result.folders(since=batch_number - 1)
                    ).drop("batch")
                )
            summary_aggs = (
                F.max("n_documents"),
                F.sum("n_distinct_words"),
                F.sum("total_length"),
            )
            self.result.append(
                metrics_df.agg(lit(batch_number), *map(zeroifnull, summary_aggs)).toDF(
                    "batch", *metrics_df.columns
                ),
                load_id,
            )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        """Return the latest totals for each word. Running totals are monotonic, so min/max gives the latest values."""
        return df.groupBy("word").agg(
            F.max("n").alias("n"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
