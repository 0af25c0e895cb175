"""Append-only streaming jobs: CSV ingestion into Silver and deduplication of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.sql import aliased_columns, struct_of
from millwright.operators.cleaning import DERIVED_SCHEMA, to_silver, with_reading_day
from millwright.record import RECORD_COLUMNS, RECORD_SCHEMA, STANDARD_SCHEMA
from millwright.sources.csv_files import stream_sensor_csv
from millwright.sources.day_table import DayTable
from millwright.streaming.job import FILES_PER_BATCH, FOLD_EVERY, StreamJob

# The two 64-bit halves of a record's digest. xxhash64 skips nulls, so each field is hashed with a null indicator.
_MARKED_FIELDS = ", ".join(f"{name} IS NULL, {name}" for name in RECORD_COLUMNS)
_DIGEST = {
    "digest_high": f"xxhash64(0, {_MARKED_FIELDS})",
    "digest_low": f"xxhash64(1, {_MARKED_FIELDS})",
}


class SilverIngest(StreamJob):
    """Appends the rows of each new CSV file to Silver. The file sink's metadata log gives exactly-once semantics."""

    def watch(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        return stream_sensor_csv(
            self.spark, input_dir, maxFilesPerTrigger=files_per_batch
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{STANDARD_SCHEMA}, {DERIVED_SCHEMA}").parquet(
            f"{self.root}/silver"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            to_silver(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.root}/silver")
        )


class DistinctReadings(StreamJob):
    """Deduplicates readings, regardless of how late the duplicates arrive.

    Unbounded lateness rules out a watermark, so Spark's built-in deduplication would keep every record in
    state indefinitely. This job deduplicates against the output table instead: duplicates share a date, so
    each batch is compared only with the partitions for its own dates. Each record is stored with a 128-bit
    digest, and only the digest columns are read or shuffled from those partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            f"{RECORD_SCHEMA}, digest_high bigint, digest_low bigint, reading_day date"
        )
        self.table = DayTable(spark, f"{root}/readings", schema, fold_every=FOLD_EVERY)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*RECORD_COLUMNS)

    def unseen(self, readings: DataFrame) -> DataFrame:
        """Return the distinct readings that are not yet stored, in the output table's schema."""
        stored_digests_df = self.table.read(
            self.table.days_of(with_reading_day(readings))
        ).select(*_DIGEST)
        deduplicated_df = readings.select(
            *aliased_columns(_DIGEST, record=struct_of(RECORD_COLUMNS))
        ).dropDuplicates(list(_DIGEST))
        return with_reading_day(
            deduplicated_df.join(stored_digests_df, list(_DIGEST), "left_anti").select(
                "record.*", *_DIGEST
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.table.add_load(
                self.unseen(batch_df), batch_id
            )
        )
