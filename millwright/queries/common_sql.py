"""SQL fragments shared by the DuckDB queries, which read each landing table through a view of the same name."""

from millwright.record import FIELDS, RECORD_COLUMNS, STANDARD_HEADERS

RECORD = ", ".join(RECORD_COLUMNS)
CUTOFF = "TIMESTAMP '2025-02-10'"

# Split `line_text` into a list of field values.
SPLIT_LINE = r"""[
    nullif(CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
    FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)]"""

SPLIT_LINES = f"""(
    SELECT *, {SPLIT_LINE} AS fields FROM sensor_csv_lines WHERE line_no > 0 AND trim(line_text, ' ') != '')"""

# Maps each Spark type to its DuckDB type and a regex for valid CSV values.
_TYPES = {
    "int": ("INTEGER", "[-+]?[0-9]+"),
    "bigint": ("BIGINT", "[-+]?[0-9]+"),
    "double": ("DOUBLE", " *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *"),
    "date": ("DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "timestamp_ntz": (
        "TIMESTAMP",
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    ),
}


def parse_as(text: str, field_type: str) -> str:
    """Return SQL that casts CSV text to ``field_type``, yielding null for invalid values."""
    if field_type == "string":
        return text
    duckdb_type, pattern = _TYPES[field_type]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {duckdb_type}) END"


def round_two_places(value: str) -> str:
    """Return SQL that rounds a double to two decimals. Casting via VARCHAR makes 1.005 round half up, as in Spark."""
    return f"(CASE WHEN isfinite({value}) THEN round(({value})::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE ELSE {value} END)"


def normalize_label(label: str) -> str:
    """Return SQL that lowercases a label and trims surrounding whitespace."""
    return f"lower(trim({label}, ' ' || chr(9) || chr(160) || chr(12288)))"


def count_where(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def union_over_fields(template: str, fields) -> str:
    """Substitute each field for ``{0}`` in the template and combine the queries with UNION ALL."""
    return (
        "("
        + " UNION ALL ".join(f"({template.format(field)})" for field in fields)
        + ")"
    )


_PARSED_FIELDS = ", ".join(
    f'{parse_as(f"fields[{position}]", field.type)} AS "{name}"'
    for position, (field, name) in enumerate(zip(FIELDS, STANDARD_HEADERS), 1)
)
DELIVERED_RECORDS = f"(SELECT file_id, {_PARSED_FIELDS} FROM {SPLIT_LINES})"
CSV_RECORDS = f"(SELECT * EXCLUDE (file_id) FROM {DELIVERED_RECORDS})"

FAULT_FLAG = "CASE fault_detected WHEN 1 THEN 'Yes' ELSE 'No' END AS fault_flag"
TRIGGER_FLAG = "CASE predictive_maintenance_trigger WHEN 1 THEN 'Yes' ELSE 'No' END AS maintenance_trigger_flag"
DIFFERENCE = "TRY_CAST(temperature_c::BIGINT - ambient_temperature_c AS INTEGER) AS temperature_difference_c"
DERIVED_COLUMNS = f"{FAULT_FLAG}, {TRIGGER_FLAG}, {DIFFERENCE}"

FAULT_ROWS = count_where("fault_detected = 1")
FAULTS = "sum(fault_detected)::BIGINT AS total_faults"
TRIGGERS = "sum(predictive_maintenance_trigger)::BIGINT AS maintenance_triggers"


def _avg_exprs(*fields: str) -> str:
    return ", ".join(
        f"{round_two_places(f'sum({field})::DOUBLE / count({field})')} AS avg_{field}"
        for field in fields
    )


EQUIPMENT_MEASURES = f"""
    count(*) AS total_observations, {FAULTS},
    {round_two_places("sum(fault_detected)::DOUBLE / count(*) * 100")} AS fault_rate_pct, {TRIGGERS},
    {_avg_exprs("temperature_c", "vibration_ms2", "maintenance_cost_usd", "repair_time_hours")}"""

FAILURE_MEASURES = f"""
    count(*) AS total_records, {FAULTS}, {TRIGGERS},
    {_avg_exprs("temperature_c", "vibration_ms2", "repair_time_hours", "maintenance_cost_usd")}"""


def equipment_summary_sql(source: str = "sensor_readings") -> str:
    """Return a subquery that computes the Gold equipment summary from ``source``."""
    return f"(SELECT equipment_id, equipment_criticality, {EQUIPMENT_MEASURES} FROM {source} GROUP BY 1, 2)"


def failure_summary_sql(source: str = "sensor_readings") -> str:
    """Return a subquery that computes the Gold failure summary from ``source``."""
    return f"(SELECT failure_type, {FAILURE_MEASURES} FROM {source} GROUP BY 1)"
