"""Input helpers shared by several reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import time_literal
from millwright.record import RECORD_COLUMNS
from millwright.sources import landing
from millwright.sources.archive import restore_csv_files
from millwright.sources.csv_files import read_sensor_csv
from millwright.sources.workspace import create_scratch_folder

# Default cutoff: initial loads and model training use the data before this date.
CUTOFF = date(2025, 2, 10)


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split on ``time_col`` into rows before the cutoff and rows at or after it."""
    return df.filter(f"{time_col} < {time_literal(cutoff)}"), df.filter(
        f"{time_col} >= {time_literal(cutoff)}"
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 27 record fields of the landed readings, excluding arrival time."""
    return landing.readings(spark, data_dir).selectExpr(*RECORD_COLUMNS)


def stage_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines to a scratch folder as CSV files with headers, and return its path."""
    return restore_csv_files(
        landing.read_csv_lines(spark, data_dir), create_scratch_folder(spark)
    )


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV files with the fixed schema and raw column names."""
    return read_sensor_csv(spark, stage_csv_files(spark, data_dir))
