"""Service history and effectiveness, derived from the readings' ``last_maintenance_date``.

Readings are aggregated to one row per equipment and date before any window function, so each
window partition is bounded by the number of days rather than the number of readings.
"""

from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns, present
from millwright.operators.reliability import day_range_window

_DAYS_BETWEEN = "datediff(service_date, lag(service_date) OVER (PARTITION BY equipment_id ORDER BY service_date))"


def event_log(readings: DataFrame) -> DataFrame:
    """Summarise each service: its most frequent type, mean cost and repair time, and days since the previous one."""
    service_key = ("equipment_id", "last_maintenance_date")
    totals_by_type = (
        readings.filter(present(*service_key))
        .groupBy(*service_key, "maintenance_type")
        .agg(
            *aliased_columns(
                readings="count(*)",
                cost="sum(maintenance_cost_usd)",
                costs="count(maintenance_cost_usd)",
                repair="sum(repair_time_hours)",
                repairs="count(repair_time_hours)",
            )
        )
    )
    most_frequent_type = "min(struct(maintenance_type IS NULL, -readings, maintenance_type)).maintenance_type"
    return (
        totals_by_type.groupBy(
            "equipment_id", *aliased_columns(service_date="last_maintenance_date")
        )
        .agg(
            *aliased_columns(
                observations="sum(readings)",
                maintenance_type=most_frequent_type,
                avg_maintenance_cost_usd="round(try_divide(sum(cost), sum(costs)), 2)",
                avg_repair_time_hours="round(try_divide(sum(repair), sum(repairs)), 2)",
            )
        )
        .selectExpr("*", f"{_DAYS_BETWEEN} AS days_since_previous")
    )


def service_schedule(readings: DataFrame) -> DataFrame:
    """Compute the next service due date and days overdue per equipment, using its median service interval.

    Days overdue are measured at the date of the last reading (``as_of``). Maintenance dates later than
    the reading that reports them are ignored. With fewer than two services, the due date is null.
    """
    service_date_expr = (
        "IF(last_maintenance_date <= date(reading_time), last_maintenance_date, NULL)"
    )
    return (
        readings.filter(present("equipment_id", "reading_time"))
        .groupBy("equipment_id", *aliased_columns(service_date=service_date_expr))
        .agg(*aliased_columns(seen_on="max(date(reading_time))"))
        .selectExpr("*", f"{_DAYS_BETWEEN} AS days_between")
        .groupBy("equipment_id")
        .agg(
            *aliased_columns(
                as_of="max(seen_on)",
                services="count(service_date)",
                last_service_on="max(service_date)",
                usual_days="int(ceil(median(days_between)))",
            )
        )
        .selectExpr("*", "last_service_on + usual_days AS due_on")
        .selectExpr(
            "*", "IF(as_of < due_on, 0, datediff(as_of, due_on)) AS days_overdue"
        )
    )


def service_effect(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compare fault rate and vibration in the ``window_days`` before and after each service, excluding its date."""
    agg_exprs = {
        "readings": "count(*)",
        "faults": "count_if(fault_detected = 1)",
        "vibration": "sum(vibration_ms2)",
        "vibrations": "count(vibration_ms2)",
    }
    # Build daily reading totals and service flags per equipment in a single scan.
    daily_df = (
        readings.filter(present("equipment_id"))
        .groupBy(
            "equipment_id",
            "last_maintenance_date",
            *aliased_columns(reading_day="date(reading_time)"),
        )
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            "stack(2, reading_day, false, last_maintenance_date, true) AS (day, is_service)",
        )
        .filter(present("day"))
        .groupBy("equipment_id", "day")
        .agg(
            *aliased_columns(
                {
                    name: f"sum({name}) FILTER (WHERE NOT is_service)"
                    for name in agg_exprs
                }
            ),
            *aliased_columns(serviced="bool_or(is_service)"),
        )
    )
    windows = {
        "before": day_range_window(-window_days, -1, "day"),
        "after": day_range_window(1, window_days, "day"),
    }
    return (
        daily_df.selectExpr(
            "equipment_id",
            "day AS service_date",
            "serviced",
            *(
                f"coalesce(sum(readings) {window}, 0) AS rows_{period}"
                for period, window in windows.items()
            ),
            *(
                f"sum(faults) {window} / sum(readings) {window} AS fault_share_{period}"
                for period, window in windows.items()
            ),
            *(
                f"try_divide(sum(vibration) {window}, sum(vibrations) {window}) AS vibration_{period}"
                for period, window in windows.items()
            ),
        )
        .filter("serviced")
        .drop("serviced")
    )


def fault_free_survival(readings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of remaining fault-free, by days since service.

    A service cycle ends at its first fault, or is right-censored at its last reading.
    """
    cycles = (
        readings.selectExpr(
            "*", "datediff(date(reading_time), last_maintenance_date) AS age"
        )
        .filter(f"{present('equipment_id')} AND age > 0")
        .groupBy("equipment_id", "last_maintenance_date")
        .agg(
            *aliased_columns(
                fault_age="min(IF(fault_detected = 1, age, NULL))", last_age="max(age)"
            )
        )
    )
    outcomes_by_age = cycles.groupBy(
        *aliased_columns(age_days="coalesce(fault_age, last_age)")
    ).agg(
        *aliased_columns(
            faulted="count(fault_age)", censored="count_if(fault_age IS NULL)"
        )
    )
    # Unpartitioned windows are safe here: there is one row per age in days, regardless of fleet size.
    return outcomes_by_age.selectExpr(
        "age_days",
        "sum(faulted + censored) OVER (ORDER BY age_days DESC) AS at_risk",
        "faulted",
        "censored",
    ).selectExpr(
        "*",
        "IF(faulted = at_risk, 0, exp(sum(log1p(-faulted / at_risk)) OVER (ORDER BY age_days))) AS survival",
    )
