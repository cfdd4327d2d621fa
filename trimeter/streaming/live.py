"""Base classes for updating an incremental table from a stream and replaying a stored table as a stream."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trimeter.arguments import require_path, require_positive
from trimeter.incremental.loads import IncrementalTable
from trimeter.plans.partitions import estimate_size_bytes, fixed_partitions_for
from trimeter.settings import SHUFFLE_PARTITIONS, temporarily
from trimeter.sinks.tables import MergedTable
from trimeter.streaming.staging import target_batch_bytes, stage_new_files

# Use RocksDB for unbounded state, so that it does not have to fit in executor memory.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The file source ignores files that are this much older than the newest it has seen. Spark's default is one week.
MAX_FILE_AGE = "36500d"


def aggregate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` per key, with an ``is_new`` flag for keys first seen in the current batch."""
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same when the batch is retried.
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )


class LiveTable(IncrementalTable):
    """An incremental table that applies each micro-batch of a stream as a load.

    The checkpoint is stored in the table's directory. After a restart, Spark retries the last batch with the
    same batch ID, and the table either completes or skips it, so every row is counted exactly once.
    """

    # Default Spark configuration for the query. Values set on the session take precedence.
    DEFAULT_SETTINGS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        require_path(folder=folder)
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start a streaming query on ``stream_df``, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's shuffle partition count, which is fixed for the life of the checkpoint.
        """
        writer = (
            self._prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/_progress")
        session = stream_df.sparkSession
        conf = {
            key: session.conf.get(key, value)
            for key, value in self.DEFAULT_SETTINGS.items()
        }
        if trigger.get("availableNow"):
            # State timeouts trigger no-data micro-batches indefinitely, so the query would never terminate.
            conf["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        with temporarily(
            session,
            {
                **conf,
                SHUFFLE_PARTITIONS.key: partitions or SHUFFLE_PARTITIONS.of(session),
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all data currently available in ``stream_df``, then stop and return the result."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()
        return self.read()

    def replay(
        self, path: str, schema: str, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Backfill from the Parquet table at ``path``, skipping files processed by earlier replays.

        Each micro-batch reads up to about ``bytes_per_batch`` (default: one full split per core), and even a small
        table produces several batches. Raises an error if a file has been rewritten since it was processed.

        If every file fits in a batch on the first replay, files are always read in place, and later replays must use
        the same ``path``. Otherwise new files are copied to a staging directory and split to fit the batch size.
        """
        if bytes_per_batch is None:
            bytes_per_batch = (
                self.spark.sparkContext.defaultParallelism
                * self.spark._jconf.filesMaxPartitionBytes()
            )
        require_positive(bytes_per_batch=bytes_per_batch)
        staging_dir = f"{self.folder}/replay"
        source_path = stage_new_files(
            self.spark, path, schema, staging_dir, bytes_per_batch
        )
        staged_df = self.spark.read.schema(schema).parquet(
            source_path, recursiveFileLookup=source_path == staging_dir
        )
        max_bytes = target_batch_bytes(estimate_size_bytes(staged_df), bytes_per_batch)
        reader = self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=max_bytes, maxFileAge=MAX_FILE_AGE
        )
        stream_df = reader.parquet(
            source_path, recursiveFileLookup=source_path == staging_dir
        )
        return self.catch_up(
            stream_df.select(*StructType.fromDDL(schema).names),
            fixed_partitions_for(staged_df),
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, f"batch-{batch_id}")


class StreamingAggregateTable(LiveTable):
    """A streaming table backed by a stateful aggregation. Each batch holds the updated totals of the changed keys."""

    totals: MergedTable

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if load_id in self.totals.loads:
            # The table already has this retried batch, but it must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        super().apply(batch_df, load_id)

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        self.totals.merge(batch_df, load_id)
