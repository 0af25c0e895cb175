"""End-of-day equipment condition features for the forecasting models.

To avoid data leakage, features use only the current day and the preceding weeks.
"""

from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.models.signals import Signals
from millwright.operators.reliability import aggregate_equipment_daily, day_range_window

_FAULTY = "int(fault_detected <=> 1)"
_FOUR_WEEKS = day_range_window(-27, 0)
_SERVICE_AGE = "datediff(reading_day, serviced_on)"

_FEATURES = {
    "fault_today": "int(first_fault_at IS NOT NULL)",
    "recent_faults": "closing_faults",
    "recent_triggers": "closing_triggers",
    "recent_warnings": "closing_warnings",
    "heat": "closing_rise",
    "unusual_heat": f"closing_rise - avg(closing_rise) {_FOUR_WEEKS}",
    "unusual_vibration": f"closing_vibration - avg(closing_vibration) {_FOUR_WEEKS}",
    "voltage_sag": "closing_sag",
    "faulty_days": f"avg(int(first_fault_at IS NOT NULL)) {_FOUR_WEEKS}",
    "reporting_rate": f"ln(avg(readings) {_FOUR_WEEKS})",
    "service_age": f"log1p({_SERVICE_AGE})",
}

# The feature columns of ``daily_condition``, as the name-to-expression mapping the fitting functions expect.
CONDITION_FEATURES = {name: name for name in _FEATURES}


def _end_of_day_ewma(signal: str) -> str:
    """Build a SQL aggregate for the signal's end-of-day weighted mean. Weights double every two hours."""
    weight = "shiftleft(1L, int(hour(reading_time) div 2))"
    return f"sum({weight} * {signal}) / sum(IF({signal} IS NULL, NULL, {weight}))"


def daily_condition(readings: DataFrame, signals: Signals = Signals()) -> DataFrame:
    """Compute the ``CONDITION_FEATURES``, last reading time, and first and last fault times per equipment and day."""
    daily = aggregate_equipment_daily(
        readings,
        readings="count(*)",
        last_reading_at="max(reading_time)",
        first_fault_at="min(IF(fault_detected = 1, reading_time, NULL))",
        last_fault_at="max(IF(fault_detected = 1, reading_time, NULL))",
        serviced_on="max(IF(last_maintenance_date <= date(reading_time), last_maintenance_date, NULL))",
        closing_faults=_end_of_day_ewma(_FAULTY),
        closing_triggers=_end_of_day_ewma("int(predictive_maintenance_trigger <=> 1)"),
        closing_warnings=_end_of_day_ewma("int(fault_status <=> 'Warning')"),
        closing_rise=_end_of_day_ewma(signals.temperature_rise),
        closing_vibration=_end_of_day_ewma(signals.log_vibration),
        closing_sag=_end_of_day_ewma(signals.voltage_sag_pct),
    )
    passthrough_columns = (
        "equipment_id",
        "reading_day",
        "last_reading_at",
        "first_fault_at",
        "last_fault_at",
    )
    return daily.select(*passthrough_columns, *aliased_columns(_FEATURES))
