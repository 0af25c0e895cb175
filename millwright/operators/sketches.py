"""Single-scan estimates using fixed-size sketches, for tables too large to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.functions.numeric import finite_or_null
from millwright.functions.sql import literal, aliased_columns, present, quoted
from millwright.operators.skew import coalesce_for_sketches

# HyperLogLog with 2 ** 14 registers: 16 KB at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def _null_safe_hash(columns: Sequence[str]) -> str:
    """Build a hash expression that includes a null flag per column, because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{quoted(column)}, {quoted(column)} IS NULL' for column in columns)})"


def estimate_field_cardinality(
    rows: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the distinct count of each column and of the ``whole_record``, counting null as a value."""
    column_sets = {
        **{column: [column] for column in rows.columns},
        "whole_record": rows.columns,
    }
    hashed = rows.selectExpr(
        *(
            f"{_null_safe_hash(columns)} AS {quoted(name)}"
            for name, columns in column_sets.items()
        )
    )
    estimates = ", ".join(
        f"{literal(name)}, hll_sketch_estimate(hll_sketch_agg({quoted(name)}, {sketch_bits}))"
        for name in column_sets
    )
    return coalesce_for_sketches(hashed).selectExpr(
        f"stack({len(column_sets)}, {estimates}) AS (field_name, approx_distinct)"
    )


def estimate_active_sensors(
    readings: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of active sensors per day and over the trailing seven days.

    Seven-day estimates are unions of the daily sketches, so readings are scanned only once.
    """
    daily_sketches = (
        coalesce_for_sketches(readings.filter(present("sensor_id", "reading_time")))
        .groupBy(*aliased_columns(day="date(reading_time)"))
        .agg(
            *aliased_columns(
                readings="count(*)",
                sensors=f"hll_sketch_agg(xxhash64(sensor_id), {sketch_bits})",
            )
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(*aliased_columns(reading_day="day + days_later"))
        .agg(
            *aliased_columns(
                observations="max(readings) FILTER (WHERE days_later = 0)",
                sensors_day="max(hll_sketch_estimate(sensors)) FILTER (WHERE days_later = 0)",
                sensors_7d="greatest(hll_sketch_estimate(hll_union_agg(sensors)), max(hll_sketch_estimate(sensors)))",
            )
        )
        .filter(present("observations"))
    )


def estimate_equipment_quantiles(
    readings: DataFrame,
    fields: Sequence[str] = ("temperature_c", "vibration_ms2"),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of each field's finite values, per equipment.

    Estimates are observed values with a rank error of at most ``value_count / accuracy``.
    """

    def build_summary_expr(field: str) -> str:
        value = finite_or_null(f"double({field})")
        quantiles = f"percentile_approx({value}, array(0.5, 0.95, 0.99), {accuracy})"
        return f"""struct({literal(field)} AS field_name, count({value}) AS value_count,
                          {quantiles}[0] AS p50, {quantiles}[1] AS p95, {quantiles}[2] AS p99)"""

    summary_array = f"array({', '.join(map(build_summary_expr, fields))})"
    summaries = (
        coalesce_for_sketches(readings)
        .groupBy("equipment_id")
        .agg(*aliased_columns(fields=summary_array))
    )
    return summaries.selectExpr("equipment_id", "inline(fields)").filter(
        "value_count > 0"
    )
