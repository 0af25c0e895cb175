"""Reliability engineering queries: temporal and spatial fault patterns, maintenance, vibration and sensor health."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import (
    floor,
    maintenance,
    reliability,
    resampling,
    sensors,
    vibration,
)
from millwright.sources import landing


def fault_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank equipment by number of fault readings, with the cumulative share of all faults."""
    return reliability.fault_pareto(landing.readings(spark, data_dir))


def equipment_fault_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics by equipment, including the trailing 7-day fault rate."""
    return reliability.fault_trend(landing.readings(spark, data_dir))


def equipment_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature, vibration and current hourly by equipment, interpolating gaps of up to 24 hours."""
    return resampling.resample_readings(landing.readings(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive fault readings into episodes so that each breakdown is counted once."""
    return reliability.fault_episodes(landing.readings(spark, data_dir))


def equipment_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF), mean time to recovery (MTTR) and availability by equipment."""
    return reliability.availability(landing.readings(spark, data_dir))


def equipment_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum running, idle, stopped and servicing hours by equipment, so that faults can be compared with usage."""
    return reliability.utilisation(landing.readings(spark, data_dir))


def trigger_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a maintenance trigger preceded each fault onset, and its lead time."""
    return reliability.trigger_lead_time(landing.readings(spark, data_dir))


def criticality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of equipment criticality."""
    return reliability.criticality_history(landing.readings(spark, data_dir))


def maintenance_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract service events from the readings, with type, cost, repair time and days since the previous service."""
    return maintenance.event_log(landing.readings(spark, data_dir))


def service_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next service due date and days overdue by equipment, based on its median service interval."""
    return maintenance.service_schedule(landing.readings(spark, data_dir))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fault rate and vibration in the week before and the week after each service."""
    return maintenance.service_effect(landing.readings(spark, data_dir))


def fault_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier probability of remaining fault-free by days since the last service."""
    return maintenance.fault_free_survival(landing.readings(spark, data_dir))


def rolling_vibration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose vibration is far above the equipment's trailing 7-day baseline."""
    return vibration.rolling_alerts(landing.readings(spark, data_dir))


def vibration_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline vibration by equipment, iteratively removing outliers until none remain."""
    return vibration.compute_baselines(landing.readings(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between readings that are much longer than the sensor's median reporting interval."""
    return sensors.reporting_gaps(landing.readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive identical vibration values from a sensor or logger."""
    return sensors.stuck_sensors(landing.both_feeds(spark, data_dir))


def neighbour_fault_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby equipment with faults in the same hour, which may indicate a common cause."""
    return floor.neighbour_fault_pairs(landing.readings(spark, data_dir))


def fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring fault-prone positions on the factory floor into hotspots."""
    return floor.fault_hotspots(landing.readings(spark, data_dir))
