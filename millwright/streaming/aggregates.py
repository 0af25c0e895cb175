"""Streaming jobs that maintain running aggregates. Late readings are included unless a job documents otherwise."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.clock import HOUR, hour_start, interval_literal
from millwright.functions.sql import aliased_columns, present, struct_of
from millwright.operators.summaries import (
    EQUIPMENT_INPUTS,
    EQUIPMENT_KEYS,
    equipment_summary,
)
from millwright.record import READINGS_SCHEMA
from millwright.sources.keyed_table import KeyedTable
from millwright.sources.sinks import replace_table
from millwright.streaming.job import StreamJob, create_upsert_writer


class EquipmentSummary(StreamJob):
    """Incrementally updates the Gold equipment summary. Its state is one row of aggregates per group."""

    INPUTS = EQUIPMENT_INPUTS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/equipment_summary", EQUIPMENT_KEYS)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return create_upsert_writer(
            equipment_summary(stream_df, sort=False), self.table
        )


class EquipmentState(StreamJob):
    """Tracks the latest condition and last fault time per equipment. Late readings never overwrite newer state."""

    # The max of a struct of these columns is the latest reading; columns after the two timestamps are tie-breakers.
    CONDITION = (
        "reading_time",
        "arrived_at",
        "sensor_id",
        "operational_status",
        "fault_status",
        "temperature_c",
        "vibration_ms2",
    )
    INPUTS = ("equipment_id", "fault_detected", *CONDITION)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/equipment_state", ["equipment_id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        state_df = (
            stream_df.filter(present("equipment_id", "reading_time"))
            .groupBy("equipment_id")
            .agg(
                *aliased_columns(
                    latest=f"max({struct_of(self.CONDITION)})",
                    last_fault_at="max(IF(fault_detected = 1, reading_time, NULL))",
                )
            )
        )
        return create_upsert_writer(
            state_df.select("equipment_id", "latest.*", "last_fault_at"), self.table
        )


class HourlyFaults(StreamJob):
    """Aggregates on-time readings by hourly window and criticality, and routes the rest to a side table.

    A reading is on time if it arrived within ``allowed_delay`` of its event time. Unlike a watermark,
    this depends only on the row itself, so results are independent of micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, root: str, allowed_delay: timedelta = 2 * HOUR
    ):
        super().__init__(spark, root)
        self.allowed_delay = allowed_delay
        self.table = KeyedTable(
            spark, f"{root}/hourly_faults", ["window_start", "equipment_criticality"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def late_readings(self) -> DataFrame:
        """Read the side table of readings that arrived late or have a null timestamp."""
        return (
            self.spark.read.schema(READINGS_SCHEMA)
            .parquet(f"{self.root}/late_readings")
            .drop("batch_id")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_committed(batch_id):
            return
        is_on_time = f"(arrived_at <= reading_time + {interval_literal(self.allowed_delay)}) IS TRUE"
        replace_table(
            batch_df.filter(f"NOT {is_on_time}"),
            f"{self.root}/late_readings/batch_id={batch_id}",
        )
        hourly_groups = batch_df.filter(is_on_time).groupBy(
            *aliased_columns(window_start=hour_start("reading_time")),
            "equipment_criticality",
        )
        sum_exprs = {
            "observations": "count(*)",
            "total_faults": "sum(fault_detected)",
            "maintenance_triggers": "sum(predictive_maintenance_trigger)",
        }
        totals_df = hourly_groups.agg(
            *aliased_columns(sum_exprs, max_temperature_c="max(temperature_c)")
        )
        self.table.accumulate(
            batch_id,
            totals_df,
            {**dict.fromkeys(sum_exprs, "sum"), "max_temperature_c": "max"},
        )
