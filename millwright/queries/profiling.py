"""Data profiling queries: counts, distributions, data quality rules and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import (
    cleaning,
    csv_checks,
    profiling,
    quality,
    sketches,
    statistics,
)
from millwright.queries.common import stage_csv_files, read_raw_records, records
from millwright.sources import landing
from millwright.sources.archive import data_lines, select_header_lines
from millwright.sources.csv_files import read_untyped_csv


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary readings."""
    return profiling.preview(records(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the CSV files."""
    return profiling.row_count(read_raw_records(spark, data_dir))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV files: total and distinct rows, plus each column's null count, cardinality and skew."""
    return profiling.profile_report(
        cleaning.standardize_names(read_raw_records(spark, data_dir))
    )


def standardize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV header field to its standard name, flagging misplaced fields and name collisions."""
    return csv_checks.header_report(
        select_header_lines(landing.read_csv_lines(spark, data_dir))
    )


def csv_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines per CSV file by rejection reason, to help identify failing loggers."""
    return csv_checks.delivery_health(
        data_lines(landing.read_csv_lines(spark, data_dir))
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV column without a declared schema."""
    return csv_checks.infer_types(
        read_untyped_csv(spark, stage_csv_files(spark, data_dir))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and exact duplicate readings."""
    return profiling.duplicate_rows(records(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of sensor IDs and equipment IDs."""
    keys = {"distinct_sensors": "sensor_id", "distinct_equipment": "equipment_id"}
    return profiling.key_cardinality(landing.readings(spark, data_dir), keys)


def observations_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by sensor."""
    return profiling.frequencies(landing.readings(spark, data_dir), "sensor_id")


def observations_per_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by equipment."""
    return profiling.frequencies(landing.readings(spark, data_dir), "equipment_id")


def equipment_criticality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by equipment and criticality, to identify equipment with more than one rating."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "equipment_id", "equipment_criticality"
    )


def fault_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by fault status."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "fault_status", sort=False
    )


def failure_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by failure type."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "failure_type", sort=False
    )


def fault_status_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by fault status and failure type."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "fault_status", "failure_type"
    )


def fault_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by fault indicator and maintenance trigger."""
    return profiling.frequencies(
        landing.readings(spark, data_dir),
        "fault_detected",
        "predictive_maintenance_trigger",
    )


def failure_type_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by failure type and maintenance trigger, to check whether a type leaks the trigger label."""
    return profiling.frequencies(
        landing.readings(spark, data_dir),
        "failure_type",
        "predictive_maintenance_trigger",
    )


def fault_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by fault indicator value, which should be only 0 or 1."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "fault_detected", sort=False
    )


def trigger_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by maintenance trigger value, which should be only 0 or 1."""
    return profiling.frequencies(
        landing.readings(spark, data_dir), "predictive_maintenance_trigger", sort=False
    )


def categorical_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the eight categorical columns."""
    return profiling.categorical_distributions(landing.readings(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the eight measures."""
    return profiling.numeric_summary(landing.readings(spark, data_dir))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each completeness, range, date and uniqueness rule."""
    return quality.rule_report(
        landing.readings(spark, data_dir), landing.measure_limits(spark, data_dir)
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and labels that differ only in case or surrounding whitespace, with their most frequent spelling."""
    return quality.label_variants(landing.readings(spark, data_dir))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative completeness of each day's readings by arrival delay in days."""
    return quality.arrival_completeness(landing.readings(spark, data_dir))


def trigger_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each categorical column leaks the maintenance trigger label."""
    return quality.check_label_leakage(landing.readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the measures and the fault indicator."""
    return statistics.compute_correlations(landing.readings(spark, data_dir))


def weekly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week distribution drift for each measure."""
    return statistics.weekly_drift(landing.readings(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each column and for entire records."""
    return sketches.estimate_field_cardinality(records(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors for each day and its trailing week."""
    return sketches.estimate_active_sensors(landing.readings(spark, data_dir))


def approx_equipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of temperature and vibration by equipment."""
    return sketches.estimate_equipment_quantiles(landing.readings(spark, data_dir))
