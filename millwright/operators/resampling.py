"""Resample irregular readings onto a regular time grid so that equipment can be charted and compared."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.clock import (
    DAY,
    HOUR,
    epoch_micros,
    from_epoch_micros,
    to_micros,
)
from millwright.functions.numeric import finite_or_null, floor_div
from millwright.functions.sql import aliased_columns, present, quoted
from millwright.operators.reliability import EQUIPMENT_TIME_KEY
from millwright.operators.skew import repartition_by_keys, estimate_partition_count
from millwright.operators.timeline import measure_key_skew

# Generate the grid in chunks so that an outlier timestamp centuries away does not create a huge array.
_STEPS_PER_CHUNK = 10_000

# Hash each step's timestamps into buckets so that a burst of readings is downsampled across many tasks.
_BUCKETS_PER_STEP = 32


def resample_readings(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_c", "vibration_ms2", "current_a"),
    step: timedelta = HOUR,
    max_gap: timedelta = DAY,
) -> DataFrame:
    """Resample measures to one row per equipment and ``grid_time``, from its first reading to its last.

    Only finite values are used as data points, and distinct values at the same timestamp are averaged.
    Measures are linearly interpolated between points at most ``max_gap`` apart, and are null elsewhere.

    Readings are shuffled once, by equipment. Only the first and last points of each step affect the result, so
    hot keys are downsampled first. Their rows per task are then bounded by time span rather than reading count.
    The grid can be much larger than the input, so it is generated after the last shuffle.
    """
    step_micros = to_micros(step)
    value_columns = {
        f"value_{index}": measure for index, measure in enumerate(measures)
    }
    samples = readings.filter(present(*EQUIPMENT_TIME_KEY)).selectExpr(
        "equipment_id",
        f"{epoch_micros('reading_time')} AS tick",
        # Adding zero normalizes -0.0 to 0.0.
        *(
            f"double({finite_or_null(quoted(measure))}) + 0D AS {column}"
            for column, measure in value_columns.items()
        ),
    )
    skew = measure_key_skew(samples, "equipment_id")
    tasks, hot_key_tasks = (
        estimate_partition_count(readings.sparkSession, count)
        for count in (skew.rows, skew.busy_rows)
    )
    downsampled = _get_boundary_points(
        samples.filter(skew.busy), list(value_columns), step_micros, hot_key_tasks
    )
    rows = samples.filter(f"NOT ({skew.busy})").union(downsampled)
    rows = (
        rows.repartition(tasks, "equipment_id")
        if tasks
        else rows.repartition("equipment_id")
    )
    # A window shares its sort with the windows below, whereas a groupBy would buffer the rows a second time.
    value_sets = {
        column: f"collect_set({column}) OVER (PARTITION BY equipment_id, tick)"
        for column in value_columns
    }
    means = {column: _array_mean(column) for column in value_columns}
    points = rows.select("equipment_id", "tick", *aliased_columns(value_sets)).select(
        "equipment_id", "tick", *aliased_columns(means)
    )

    # The last row at each timestamp generates the grid from that timestamp up to, but excluding, the next.
    ordered_window = "OVER (PARTITION BY equipment_id ORDER BY tick)"
    running_window = (
        "OVER (PARTITION BY equipment_id ORDER BY tick ROWS UNBOUNDED PRECEDING)"
    )
    neighbour_exprs = {"last_tick": f"coalesce(lead(tick) {ordered_window} - 1, tick)"}
    for column in value_columns:
        point = (
            f"IF({column} IS NULL, NULL, named_struct('tick', tick, 'value', {column}))"
        )
        neighbour_exprs[f"before_{column}"] = (
            f"last({point}) IGNORE NULLS {running_window}"
        )
        neighbour_exprs[f"after_{column}"] = (
            f"lead({point}) IGNORE NULLS {ordered_window}"
        )
    first_step = f"-{floor_div('-tick', step_micros)}"
    last_step = floor_div("last_tick", step_micros)
    chunk_end = f"least(piece + {_STEPS_PER_CHUNK - 1}, last_step)"
    interpolated = {
        measure: _interpolate(column, f"grid * {step_micros}", max_gap)
        for column, measure in value_columns.items()
    }
    return (
        points.select("equipment_id", "tick", *aliased_columns(neighbour_exprs))
        .selectExpr("*", f"{first_step} AS first_step", f"{last_step} AS last_step")
        .filter("first_step <= last_step")
        .selectExpr(
            "*",
            f"explode_outer(sequence(first_step, last_step, {_STEPS_PER_CHUNK})) AS piece",
        )
        .selectExpr("*", f"explode_outer(sequence(piece, {chunk_end})) AS grid")
        .select(
            "equipment_id",
            *aliased_columns(grid_time=from_epoch_micros(f"grid * {step_micros}")),
            *aliased_columns(interpolated),
        )
    )


def _get_boundary_points(
    samples: DataFrame,
    value_columns: Sequence[str],
    step_micros: int,
    tasks: int | None,
) -> DataFrame:
    """Return mean values at the first and last timestamps of each step's buckets, overall and per measure."""
    bucket_exprs = {
        "step": floor_div("tick", step_micros),
        "part": f"pmod(hash(tick), {_BUCKETS_PER_STEP})",
    }
    keys = ["equipment_id", *bucket_exprs]
    bucket_window = f"OVER (PARTITION BY {', '.join(keys)})"
    ticks = ["tick", *(f"IF({column} IS NULL, NULL, tick)" for column in value_columns)]
    boundary_ticks = ", ".join(
        f"{agg_func}({tick}) {bucket_window}"
        for tick in ticks
        for agg_func in ("min", "max")
    )
    return (
        repartition_by_keys(
            samples.select("*", *aliased_columns(bucket_exprs)), keys, tasks
        )
        .selectExpr("*", f"tick IN ({boundary_ticks}) AS is_outer")
        .filter("is_outer")
        .groupBy(*keys, "tick")
        .agg(
            *aliased_columns(
                {
                    column: _array_mean(f"collect_set({column})")
                    for column in value_columns
                }
            )
        )
        .drop(*bucket_exprs)
    )


def _array_mean(array_expr: str) -> str:
    """Build a SQL expression for the order-independent mean of an array, or null if it is empty."""
    total = f"aggregate(sort_array({array_expr}), 0D, (total, one) -> total + one)"
    return f"IF(size({array_expr}) < 2, get({array_expr}, 0), {total} / size({array_expr}))"


def _interpolate(column: str, tick: str, max_gap: timedelta) -> str:
    """Build SQL that linearly interpolates between the last point at or before ``tick`` and the first after it."""
    before = f"before_{column}"
    after = f"after_{column}"
    fraction = f"(({tick} - {before}.tick) / ({after}.tick - {before}.tick))"
    return f"""CASE
        WHEN {before}.tick = {tick} THEN {before}.value
        WHEN {after}.tick - {before}.tick <= {to_micros(max_gap)}
        THEN {before}.value + ({after}.value - {before}.value) * {fraction} END"""
