"""Schema of the sensor record: one observation of one piece of equipment by one sensor."""

from typing import NamedTuple

from millwright.functions.naming import standard_name


class Field(NamedTuple):
    """A field's CSV header, its column name in the readings table, and its SQL type."""

    header: str
    name: str
    type: str


# The 27 fields, in the order in which the plant's loggers export them.
FIELDS = (
    Field("Sensor_ID", "sensor_id", "string"),
    Field("Timestamp", "reading_time", "timestamp_ntz"),
    Field("Voltage (V)", "voltage_v", "int"),
    Field("Current (A)", "current_a", "double"),
    Field("Temperature (°C)", "temperature_c", "int"),
    Field("Power (W)", "power_w", "double"),
    Field("Humidity (%)", "humidity_pct", "int"),
    Field("Vibration (m/s²)", "vibration_ms2", "double"),
    Field("Equipment_ID", "equipment_id", "string"),
    Field("Operational Status", "operational_status", "string"),
    Field("Fault Status", "fault_status", "string"),
    Field("Failure Type", "failure_type", "string"),
    Field("Last Maintenance Date", "last_maintenance_date", "date"),
    Field("Maintenance Type", "maintenance_type", "string"),
    Field("Failure History", "failure_history", "string"),
    Field("Repair Time (hrs)", "repair_time_hours", "int"),
    Field("Maintenance Costs (USD)", "maintenance_cost_usd", "int"),
    Field("Ambient Temperature (°C)", "ambient_temperature_c", "int"),
    Field("Ambient Humidity (%)", "ambient_humidity_pct", "int"),
    Field("External Factors", "external_factors", "string"),
    Field("X", "x", "int"),
    Field("Y", "y", "int"),
    Field("Z", "z", "int"),
    Field("Equipment Relationship", "equipment_relationship", "string"),
    Field("Equipment Criticality", "equipment_criticality", "string"),
    Field("Fault Detected", "fault_detected", "int"),
    Field("Predictive Maintenance Trigger", "predictive_maintenance_trigger", "int"),
)

RECORD_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
READINGS_SCHEMA = f"{RECORD_SCHEMA}, arrived_at timestamp_ntz"

RECORD_COLUMNS = tuple(field.name for field in FIELDS)
NUMERIC_COLUMNS = tuple(
    field.name for field in FIELDS if field.type in ("int", "double")
)

# Silver tables built from CSV derive column names from the headers, so their event time column is ``timestamp``.
STANDARD_HEADERS = tuple(standard_name(field.header) for field in FIELDS)
STANDARD_SCHEMA = ", ".join(
    f"{name} {field.type}" for name, field in zip(STANDARD_HEADERS, FIELDS)
)

# Natural key that matches a resent or corrected record to the original reading.
READING_KEY = ("sensor_id", "reading_time")

# Columns required to assign a record to a sensor or equipment history.
KEY_COLUMNS = (*READING_KEY, "equipment_id")

# Default measure and categorical columns for data profiling.
MEASURE_COLUMNS = (
    "voltage_v",
    "current_a",
    "temperature_c",
    "power_w",
    "humidity_pct",
    "vibration_ms2",
    "repair_time_hours",
    "maintenance_cost_usd",
)
CATEGORY_COLUMNS = (
    "operational_status",
    "fault_status",
    "failure_type",
    "maintenance_type",
    "failure_history",
    "external_factors",
    "equipment_relationship",
    "equipment_criticality",
)
