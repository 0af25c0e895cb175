"""Raw-to-Silver cleaning: standardize column names and derive Yes/No flags and the temperature difference."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.naming import canonical_name, normalized_name, standard_name


def yes_no(indicator: str) -> str:
    """Return a SQL expression that maps 1 to ``Yes`` and anything else, including null, to ``No``."""
    return f"IF({indicator} = 1, 'Yes', 'No')"


# Columns added in Silver. The difference is null on 32-bit overflow, so one bad record can't fail a load.
DERIVED_COLUMNS = {
    "fault_flag": yes_no("fault_detected"),
    "maintenance_trigger_flag": yes_no("predictive_maintenance_trigger"),
    "temperature_difference_c": "try_subtract(temperature_c, ambient_temperature_c)",
}
DERIVED_SCHEMA = (
    "fault_flag string, maintenance_trigger_flag string, temperature_difference_c int"
)


def _rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    new_names = [rename_fn(column) for column in df.columns]
    name_counts = Counter(new_names)
    colliding_columns = [
        column for column, name in zip(df.columns, new_names) if name_counts[name] > 1
    ]
    if colliding_columns:
        raise ValueError(f"Column names collide once standardized: {colliding_columns}")
    return df.toDF(*new_names)


def normalize_names(raw_df: DataFrame) -> DataFrame:
    """Lower-case every column name and rewrite its spaces and unit symbols."""
    return _rename_columns(raw_df, normalized_name)


def canonicalize_names(normalized_df: DataFrame) -> DataFrame:
    """Rename the vibration, repair time and cost columns to their canonical names."""
    return _rename_columns(normalized_df, canonical_name)


def standardize_names(raw_df: DataFrame) -> DataFrame:
    """Normalize and canonicalize column names in one step. Raise ValueError if the new names collide."""
    return _rename_columns(raw_df, standard_name)


def with_derived_columns(records: DataFrame, *names: str) -> DataFrame:
    """Add the named ``DERIVED_COLUMNS``, or all of them if no names are given."""
    return records.withColumns(
        {name: F.expr(DERIVED_COLUMNS[name]) for name in names or DERIVED_COLUMNS}
    )


def with_reading_day(readings: DataFrame) -> DataFrame:
    """Add ``reading_day``, the date partition column for large tables."""
    return readings.withColumn("reading_day", F.expr("date(reading_time)"))


def to_silver(raw_df: DataFrame) -> DataFrame:
    """Transform raw batch or streaming records to Silver without dropping rows or shuffling."""
    return with_derived_columns(standardize_names(raw_df))
