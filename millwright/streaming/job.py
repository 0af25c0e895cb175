"""Shared streaming job infrastructure: root directory, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwright.record import READINGS_SCHEMA, RECORD_COLUMNS
from millwright.sources.csv_files import WATCH_OPTIONS
from millwright.sources.keyed_table import KeyedTable

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a restart.
FILES_PER_BATCH = 10_000

# Each batch adds a directory to every date partition it writes. This many of the same size are compacted into one.
FOLD_EVERY = 8


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains.

    The checkpoint is stored alongside the tables because they are linked by batch ID. Always move or
    delete the root directory as a whole.
    """

    # Required input columns. The source may omit the others.
    INPUTS: tuple[str, ...] = (*RECORD_COLUMNS, "arrived_at")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def watch(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Return a streaming DataFrame over the files that land in ``input_dir``, regardless of file age."""
        reader = self.spark.readStream.schema(READINGS_SCHEMA).options(**WATCH_OPTIONS)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without a ``trigger_interval``, process all available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def create_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Create a writer that upserts each batch's updated aggregates, committed under the batch ID."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.commit(batch_id, updates_df):
            # A replayed batch is already committed, but must still be evaluated for Spark to save its state.
            updates_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
