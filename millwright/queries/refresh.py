"""Queries that refresh Silver, Gold and the BI exports from raw CSV files, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import cleaning, summaries
from millwright.plans import refresh
from millwright.queries.common import stage_csv_files, read_raw_records, records
from millwright.sources import landing
from millwright.sources.sinks import export_csv, replace_table
from millwright.sources.workspace import create_scratch_folder


def _create_scratch_layout(spark: SparkSession) -> refresh.OutputLayout:
    return refresh.OutputLayout(create_scratch_folder(spark))


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_silver(read_raw_records(spark, data_dir))


def _select_derived_with_inputs(
    spark: SparkSession, data_dir: str, derived: str, *inputs: str
) -> DataFrame:
    readings = landing.readings(spark, data_dir).select(
        "sensor_id", "reading_time", "equipment_id", *inputs
    )
    return cleaning.with_derived_columns(readings, derived)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the CSV files and reconcile its six outputs."""
    return refresh.reconcile(
        refresh.full_refresh(
            spark, stage_csv_files(spark, data_dir), create_scratch_folder(spark)
        )
    )


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files into 27 typed columns, keeping the raw column names."""
    return read_raw_records(spark, data_dir)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with lowercase column names that contain no spaces or unit symbols."""
    return cleaning.normalize_names(read_raw_records(spark, data_dir))


def canonical_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with the canonical Silver column names."""
    return cleaning.canonicalize_names(normalize_column_names(spark, data_dir))


def fault_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's fault indicator and its derived Yes/No flag."""
    return _select_derived_with_inputs(spark, data_dir, "fault_flag", "fault_detected")


def maintenance_trigger_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's maintenance trigger and its derived Yes/No flag."""
    return _select_derived_with_inputs(
        spark, data_dir, "maintenance_trigger_flag", "predictive_maintenance_trigger"
    )


def temperature_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equipment temperature minus ambient temperature for each reading."""
    return _select_derived_with_inputs(
        spark,
        data_dir,
        "temperature_difference_c",
        "temperature_c",
        "ambient_temperature_c",
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver table from the CSV files."""
    return replace_table(
        _build_silver(spark, data_dir), _create_scratch_layout(spark).silver
    )


def equipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold equipment summary from the CSV files."""
    return replace_table(
        summaries.equipment_summary(_build_silver(spark, data_dir)),
        _create_scratch_layout(spark).gold_equipment,
    )


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold failure summary from the CSV files."""
    return replace_table(
        summaries.failure_summary(_build_silver(spark, data_dir)),
        _create_scratch_layout(spark).gold_failure,
    )


def silver_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the CSV files, register it as a temporary view and query it with SQL."""
    return summaries.register_silver_view(_build_silver(spark, data_dir))


def criticality_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count, faults, fault rate and triggers by criticality, using SQL over Silver."""
    return summaries.criticality_analysis(_build_silver(spark, data_dir))


def silver_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver table from the landing zone readings."""
    return replace_table(
        cleaning.to_silver(records(spark, data_dir)),
        _create_scratch_layout(spark).silver,
    )


def equipment_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold equipment summary from the landing zone readings."""
    return replace_table(
        summaries.equipment_summary(landing.readings(spark, data_dir)),
        _create_scratch_layout(spark).gold_equipment,
    )


def failure_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold failure summary from the landing zone readings."""
    return replace_table(
        summaries.failure_summary(landing.readings(spark, data_dir)),
        _create_scratch_layout(spark).gold_failure,
    )


def equipment_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the equipment summary as a single sorted CSV file with a header."""
    summary = summaries.equipment_summary(landing.readings(spark, data_dir))
    return export_csv(
        summary, _create_scratch_layout(spark).bi_equipment, summaries.EQUIPMENT_KEYS
    )


def failure_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the failure summary as a single sorted CSV file with a header."""
    summary = summaries.failure_summary(landing.readings(spark, data_dir))
    return export_csv(
        summary, _create_scratch_layout(spark).bi_failure, summaries.FAILURE_KEYS
    )


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the equipment, failure and criticality summaries."""
    return summaries.summary_preview(landing.readings(spark, data_dir))
