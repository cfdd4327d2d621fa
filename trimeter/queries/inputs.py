"""Input and output helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from trimeter.plans.scratch import new_scratch_path
from trimeter.sources.tables import SCHEMAS, table_path
from trimeter.streaming.live import LiveTable

# Minimum number of input partitions for the end-to-end jobs.
NUM_PARTITIONS = 4


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared checkpoint directory."""
    return output_dir or new_scratch_path(spark, "output")


def replay_as_stream(
    streaming_table: LiveTable, data_dir: str, source_name: str
) -> DataFrame:
    """Replay a source table into ``streaming_table`` in micro-batches and return the final result."""
    return streaming_table.replay(
        table_path(data_dir, source_name), SCHEMAS[source_name]
    )
