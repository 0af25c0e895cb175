"""The landing zone: Parquet tables of data received from the plant."""

from pyspark.sql import DataFrame, SparkSession

from millwright.record import READINGS_SCHEMA, RECORD_SCHEMA
from millwright.sources.filesystem import exists

READINGS = "sensor_readings"
LOGGER_READINGS = "logger_readings"
CSV_LINES = "sensor_csv_lines"
DELIVERIES = "sensor_csv_files"
CORRECTIONS = "reading_corrections"
MEASURE_LIMITS = "measure_limits"

# Tables populated by CSV ingestion. Each intake run adds a partition and reserves a range of delivery ids.
LANDED_TABLES = (CSV_LINES, READINGS, DELIVERIES)
RUN_COLUMN = "intake_run"
IDS_PER_RUN = 1 << 32

# Externally maintained tables and their schemas.
MAINTAINED_TABLES = {
    LOGGER_READINGS: READINGS_SCHEMA,
    CORRECTIONS: f"change_id bigint, changed_at timestamp_ntz, change_kind string, {RECORD_SCHEMA}",
    MEASURE_LIMITS: "measure_name string, low_limit double, high_limit double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def run_path(data_dir: str, table_name: str, run_id: int) -> str:
    """Return the path of the table partition written by one intake run."""
    return f"{table_path(data_dir, table_name)}/{RUN_COLUMN}={run_id}"


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned records, each with its arrival time (``arrived_at``)."""
    return _table(spark, data_dir, READINGS).drop(RUN_COLUMN)


def both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``readings`` with the portable logger readings, if any. Loggers have their own sensor ids."""
    if not exists(spark, table_path(data_dir, LOGGER_READINGS)):
        return readings(spark, data_dir)
    return readings(spark, data_dir).unionByName(
        _table(spark, data_dir, LOGGER_READINGS)
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV archive: ``file_id``, ``line_no`` (0 is the header) and ``line_text``."""
    return _table(spark, data_dir, CSV_LINES)


def filter_lines_by_file_range(
    lines: DataFrame, first_id: int, last_id: int
) -> DataFrame:
    """Filter archived lines to a range of delivery ids, scanning only the matching intake run partitions."""
    if RUN_COLUMN in lines.columns:
        lines = lines.filter(
            lines[RUN_COLUMN].between(first_id // IDS_PER_RUN, last_id // IDS_PER_RUN)
        )
    return lines.filter(lines.file_id.between(first_id, last_id))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered CSV file: ``file_id``, ``file_name`` and ``arrived_at``."""
    return _table(spark, data_dir, DELIVERIES)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections to readings: ``change_id``, ``changed_at``, ``change_kind`` and the record columns."""
    return _table(spark, data_dir, CORRECTIONS)


def measure_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid range of each measure: ``measure_name``, ``low_limit`` and ``high_limit``."""
    return _table(spark, data_dir, MEASURE_LIMITS)
