"""Equipment reliability metrics: fault trends, episodes, availability and warnings.

A moment is one (``equipment_id``, ``reading_time``) pair. It is faulty if any of its readings
is, so results built on moments are unaffected by duplicates or arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from millwright.functions.clock import (
    DAY,
    HOUR,
    hours_between,
    to_micros,
    micros_between,
)
from millwright.functions.naming import normalize_label
from millwright.functions.sql import aliased_columns, present
from millwright.operators.skew import with_running_totals, with_range_slices
from millwright.operators.timeline import plan_time_slices, find_state_runs
from millwright.operators.trailing import (
    OccurrenceSummary,
    aggregate_by_timestamp,
    trailing,
)

EQUIPMENT_TIME_KEY = ("equipment_id", "reading_time")

# The values of ``operational_status`` that controllers send, in lower case.
STATUSES = ("running", "idle", "stopped", "servicing")

# A run ends when the next one starts. The final run ends at its own last timestamp.
_RUN_MICROS = micros_between("started_at", "coalesce(ended_at, last_at)")


def moments(readings: DataFrame, /, **aggregates: str) -> DataFrame:
    """Aggregate readings to one row per equipment and ``reading_time``."""
    return (
        readings.filter(present(*EQUIPMENT_TIME_KEY))
        .groupBy(*EQUIPMENT_TIME_KEY)
        .agg(*aliased_columns(aggregates))
    )


def aggregate_equipment_daily(readings: DataFrame, /, **aggregates: str) -> DataFrame:
    """Aggregate readings to one row per equipment and ``reading_day``."""
    grouped = readings.filter(present(*EQUIPMENT_TIME_KEY)).groupBy(
        "equipment_id", *aliased_columns(reading_day="date(reading_time)")
    )
    return grouped.agg(*aliased_columns(aggregates))


def day_range_window(
    start_offset: int, end_offset: int, date_column: str = "reading_day"
) -> str:
    """Build a per-equipment window from ``start_offset`` to ``end_offset`` calendar days after the row's date."""
    start, end = (
        f"{abs(days)} {'PRECEDING' if days < 0 else 'FOLLOWING'}"
        for days in (start_offset, end_offset)
    )
    return f"OVER (PARTITION BY equipment_id ORDER BY unix_date({date_column}) RANGE BETWEEN {start} AND {end})"


def fault_trend(readings: DataFrame) -> DataFrame:
    """Return daily metrics per equipment, with the rolling seven-day share of faulty readings."""
    daily_metrics = aggregate_equipment_daily(
        readings,
        observations="count(*)",
        fault_rows="count_if(fault_detected = 1)",
        max_temperature_c="max(temperature_c)",
        avg_vibration_ms2="avg(vibration_ms2)",
    )
    window_7d = day_range_window(-6, 0)
    return daily_metrics.selectExpr(
        "*",
        f"sum(fault_rows) {window_7d} / sum(observations) {window_7d} AS fault_share_7d",
    )


def fault_pareto(readings: DataFrame) -> DataFrame:
    """Rank all equipment by number of faulty readings, with the cumulative share at each rank."""
    fault_counts = (
        readings.filter(present("equipment_id"))
        .groupBy("equipment_id")
        .agg(*aliased_columns(fault_rows="count_if(fault_detected = 1)"))
        .selectExpr("*", "-fault_rows AS worst_first")
    )
    order = ["worst_first", "equipment_id"]
    return with_running_totals(
        with_range_slices(fault_counts, order),
        [],
        order,
        places="1",
        faults="fault_rows",
    ).selectExpr(
        "equipment_id",
        "fault_rows",
        "running_places AS place",
        "try_divide(running_faults, total_faults) AS cumulative_share",
    )


def condition_runs(readings: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Return alternating healthy and ``faulty`` runs per equipment. See ``timeline.find_state_runs``."""
    conditions = moments(readings, faulty="bool_or(fault_detected <=> 1)")
    return find_state_runs(
        conditions,
        "equipment_id",
        "faulty",
        plan_time_slices(readings, "equipment_id", slice_width),
    )


def fault_episodes(readings: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Return one row per run of consecutive faulty moments, ending at the next healthy moment."""
    return (
        condition_runs(readings, slice_width)
        .filter("faulty")
        .selectExpr(
            "equipment_id",
            "started_at",
            "last_at AS last_fault_at",
            "moments",
            "ended_at AS recovered_at",
            f"{hours_between('started_at', 'ended_at')} AS duration_hours",
        )
    )


def availability(readings: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Compute uptime, downtime, mean time between failures, mean time to recover and availability.

    Each state is carried forward to the next moment. Ratios are null when the denominator is 0.
    """
    return (
        condition_runs(readings, slice_width)
        .groupBy("equipment_id")
        .agg(
            *aliased_columns(
                uptime_hours=f"sum(IF(faulty, 0, {_RUN_MICROS})) / {to_micros(HOUR)}",
                downtime_hours=f"sum(IF(faulty, {_RUN_MICROS}, 0)) / {to_micros(HOUR)}",
                failures="count_if(NOT faulty AND ended_at IS NOT NULL)",
                recoveries="count_if(faulty AND ended_at IS NOT NULL)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(uptime_hours, failures) AS mtbf_hours",
            "try_divide(downtime_hours, recoveries) AS mttr_hours",
            "try_divide(uptime_hours, uptime_hours + downtime_hours) AS availability",
        )
    )


def utilisation(readings: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Compute hours in each operational status, share of time running and number of halts per equipment.

    Statuses are compared ignoring case and surrounding spaces, and carried forward to the next non-null status.
    Conflicts within a moment resolve to the first in byte order. Unknown statuses count towards ``other_hours``.
    """
    statuses = moments(
        readings.filter(present("operational_status")),
        status=f"min({normalize_label('operational_status')})",
    )
    runs = find_state_runs(
        statuses,
        "equipment_id",
        "status",
        plan_time_slices(readings, "equipment_id", slice_width),
    )
    predicates = {
        **{status: f"status = '{status}'" for status in STATUSES},
        "other": f"status NOT IN {STATUSES}",
    }
    micros_by_status = {
        status: f"sum(IF({predicate}, micros, 0))"
        for status, predicate in predicates.items()
    }
    return (
        runs.selectExpr("*", f"{_RUN_MICROS} AS micros")
        .groupBy("equipment_id")
        .agg(
            *aliased_columns(
                {
                    f"{status}_hours": f"{total} / {to_micros(HOUR)}"
                    for status, total in micros_by_status.items()
                },
                utilisation=f"try_divide({micros_by_status['running']}, sum(micros))",
                halts=f"count_if({predicates['running']} AND ended_at IS NOT NULL)",
            )
        )
    )


def trigger_lead_time(
    readings: DataFrame, look_back: timedelta = 48 * HOUR, slice_width: timedelta = DAY
) -> DataFrame:
    """Count trigger moments within ``look_back`` before each fault onset, with the lead time of the earliest."""
    faulty_runs = condition_runs(readings, slice_width).filter("faulty")
    onsets = faulty_runs.selectExpr("equipment_id", "started_at AS reading_time")
    warnings = moments(
        readings.filter("predictive_maintenance_trigger = 1"), warned_at="reading_time"
    )
    warning_summary = OccurrenceSummary("warned_at")
    events = warnings.unionByName(onsets, allowMissingColumns=True)
    events = aggregate_by_timestamp(
        events, "equipment_id", warning_summary, is_onset="bool_or(warned_at IS NULL)"
    )
    return (
        trailing(events, "equipment_id", warning_summary, look_back, slice_width)
        .filter("is_onset")
        .selectExpr(
            "equipment_id",
            "reading_time AS onset_at",
            "coalesce(recent.n, 0) AS warnings",
            "recent.first_at AS first_warning_at",
            f"{hours_between('recent.first_at', 'reading_time')} AS lead_hours",
        )
    )


def criticality_history(readings: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Build an SCD Type 2 history of equipment criticality, with no gaps or overlaps between versions.

    Conflicting ratings within a moment resolve to the first in byte order.
    """
    rating_column = "equipment_criticality"
    slices = plan_time_slices(readings, "equipment_id", slice_width)
    ratings = moments(
        readings.filter(present(rating_column)),
        equipment_criticality=f"min({rating_column})",
    )
    periods = slices.assign(
        find_state_runs(ratings, "equipment_id", rating_column, slices), "started_at"
    )
    return with_running_totals(
        periods, ["equipment_id"], ["started_at"], periods="1"
    ).selectExpr(
        "equipment_id",
        "running_periods AS version",
        rating_column,
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "ended_at IS NULL AS is_current",
    )
