"""Queries that run each streaming job to completion by replaying the landing zone data in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from millwright.sources import landing
from millwright.sources.workspace import create_scratch_folder
from millwright.streaming.aggregates import (
    EquipmentState,
    EquipmentSummary,
    HourlyFaults,
)
from millwright.streaming.alerts import FaultIncidents, TriggerFollowUp
from millwright.streaming.ingest import DistinctReadings, SilverIngest
from millwright.streaming.job import StreamJob
from millwright.streaming.replay import replay_csv_lines, replay_readings


def _run_replay(job: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    root = create_scratch_folder(spark)
    return replay_readings(
        job(spark, f"{root}/job"),
        landing.table_path(data_dir, landing.READINGS),
        f"{root}/feed",
    )


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append CSV files from a monitored directory to Silver with exactly-once semantics."""
    root = create_scratch_folder(spark)
    return replay_csv_lines(
        SilverIngest(spark, f"{root}/job"),
        landing.read_csv_lines(spark, data_dir),
        f"{root}/feed",
    )


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate readings from the stream."""
    return _run_replay(DistinctReadings, spark, data_dir)


def stream_equipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Gold equipment summary from the stream."""
    return _run_replay(EquipmentSummary, spark, data_dir)


def stream_equipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state by equipment; late-arriving readings never overwrite newer state."""
    return _run_replay(EquipmentState, spark, data_dir)


def stream_hourly_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate faults and triggers by hour and criticality, separating out late-arriving readings."""
    return _run_replay(HourlyFaults, spark, data_dir)


def stream_fault_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each burst of fault readings into one incident so that a crew is alerted only once."""
    return _run_replay(FaultIncidents, spark, data_dir)


def stream_trigger_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each maintenance trigger to the fault that followed within a day, to identify false alarms."""
    return _run_replay(TriggerFollowUp, spark, data_dir)
