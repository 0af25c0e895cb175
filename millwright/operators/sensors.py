"""Sensor health checks: reporting gaps and stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.clock import DAY, micros_between
from millwright.functions.sql import aliased_columns, present
from millwright.operators.skew import repartition_by_keys
from millwright.operators.timeline import plan_time_slices, intervals, find_state_runs
from millwright.record import READING_KEY
from millwright.sources.workspace import checkpoint_rows


def reporting_gaps(
    readings: DataFrame, factor: float = 3, slice_width: timedelta = DAY
) -> DataFrame:
    """Find reporting gaps longer than ``factor`` times the sensor's exact median interval.

    The median stores one count per distinct duration. A sensor's intervals sum to its time span,
    so there are at most sqrt(2 * ticks) distinct durations at any reporting rate: under 3,000
    for six weeks at second precision, and 2.7 million with microsecond clock jitter.
    """
    slices = plan_time_slices(readings, "sensor_id", slice_width)
    reports = readings.filter(present(*READING_KEY)).select(*READING_KEY).distinct()
    duration_expr = f"{micros_between('started_at', 'ended_at')} AS micros"
    report_intervals = checkpoint_rows(
        intervals(reports, "sensor_id", slices).selectExpr("*", duration_expr)
    )
    # Replicate the median to each of the sensor's slices so that a high-volume sensor does not skew the join.
    median_intervals = (
        report_intervals.groupBy("sensor_id")
        .agg(
            *aliased_columns(usual_micros="median(micros)", slices="collect_set(slice)")
        )
        .selectExpr("sensor_id", "explode_outer(slices) AS slice", "usual_micros")
    )
    return (
        report_intervals.join(median_intervals, ["sensor_id", "slice"])
        .filter(f"micros > {factor} * usual_micros")
        .selectExpr(
            "sensor_id",
            "started_at AS gap_start",
            "ended_at AS gap_end",
            "micros / 1e6 AS gap_seconds",
            "usual_micros / 1e6 AS usual_seconds",
        )
    )


def stuck_sensors(
    readings: DataFrame,
    measure: str = "vibration_ms2",
    min_reports: int = 3,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Find periods where a sensor reported an identical value at ``min_reports`` or more consecutive timestamps.

    Real signals are noisy, so a constant value suggests a stuck sensor. Null values are
    skipped, and a timestamp with conflicting values ends a period.
    """
    slices = plan_time_slices(readings, "sensor_id", slice_width)
    reports = (
        repartition_by_keys(
            readings.filter(present(*READING_KEY, measure)).select(
                *READING_KEY, measure
            ),
            READING_KEY,
            slices.tasks,
        )
        .groupBy(*READING_KEY)
        .agg(
            *aliased_columns(
                stuck_value=f"IF(min({measure}) = max({measure}), double(min({measure})), NULL)"
            )
        )
    )
    return (
        find_state_runs(reports, "sensor_id", "stuck_value", slices)
        .filter(f"{present('stuck_value')} AND moments >= {min_reports}")
        .selectExpr(
            "sensor_id",
            "started_at",
            "last_at",
            "moments AS reports",
            "stuck_value",
            "ended_at AS freed_at",
        )
    )
