"""DuckDB SQL equivalents of the ``queries.profiling`` queries that have exact results."""

from itertools import combinations

from millwright.queries import common_sql as sql
from millwright.queries.loading_sql import CSV_QUARANTINE_LOAD
from millwright.record import (
    CATEGORY_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    STANDARD_HEADERS,
)

ROW_COUNT = f"SELECT count(*) AS count FROM {sql.SPLIT_LINES}"

_FIELD_PROFILE = """
SELECT '{0}' AS field_name,
       (SELECT count(*) FROM records) AS total_rows,
       (SELECT n FROM different) AS distinct_rows,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(*) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT "{0}" AS value, count(*) AS n FROM records GROUP BY 1)"""

RAW_PROFILE_REPORT = f"""
WITH records AS MATERIALIZED {sql.CSV_RECORDS},
     different AS MATERIALIZED (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM records))
SELECT * FROM {sql.union_over_fields(_FIELD_PROFILE, STANDARD_HEADERS)}"""

CSV_DELIVERY_HEALTH = f"""
SELECT file_id, count(*) AS data_lines,
       {sql.count_where("reason = 'field_count'")} AS field_count_lines,
       {sql.count_where("reason = 'ill_typed'")} AS ill_typed_lines,
       {sql.count_where("reason = 'missing_key'")} AS missing_key_lines,
       count(reason) / count(*) AS rejected_share
FROM {sql.SPLIT_LINES} LEFT JOIN ({CSV_QUARANTINE_LOAD}) USING (file_id, line_no) GROUP BY 1"""

STANDARDIZE_CSV_HEADERS = f"""
WITH headers AS (
    SELECT file_id, {sql.SPLIT_LINE} AS fields FROM sensor_csv_lines WHERE line_no = 0 AND trim(line_text, ' ') != ''
), fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS raw_name FROM headers
), normalized AS (
    SELECT *, replace(translate(lower(raw_name), ' ²()°', '_2'), '%', 'pct') AS name FROM fields
), standard AS (
    SELECT file_id, field_no, raw_name,
           CASE name WHEN 'vibration_m/s2' THEN 'vibration_ms2'
                     WHEN 'repair_time_hrs' THEN 'repair_time_hours'
                     WHEN 'maintenance_costs_usd' THEN 'maintenance_cost_usd' ELSE name END AS standard_name
    FROM normalized
)
SELECT *, coalesce(standard_name = {list(STANDARD_HEADERS)}[field_no], false) AS in_place,
       count(standard_name) OVER (PARTITION BY file_id, standard_name) > 1 AS collides
FROM standard"""


def _all_parse_as(*types: str) -> str:
    return f"bool_and(value IS NULL OR {' OR '.join(sql.parse_as('value', name) + ' IS NOT NULL' for name in types)})"


CSV_SCAN_INFERRED = f"""
SELECT field_no::INTEGER AS field_no,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN {_all_parse_as("int")} THEN 'int'
            WHEN {_all_parse_as("bigint")} THEN 'bigint'
            WHEN {_all_parse_as("double")} THEN 'double'
            WHEN {_all_parse_as("date")} THEN 'date'
            WHEN {_all_parse_as("date", "timestamp_ntz")} THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled_values
FROM range(1, 28) AS positions(field_no)
LEFT JOIN (SELECT generate_subscripts(fields, 1) AS field_no, unnest(fields) AS value FROM {sql.SPLIT_LINES})
USING (field_no)
GROUP BY 1"""

NULL_COUNTS = f"""
SELECT {", ".join(f"count(*) - count({name}) AS {name}" for name in RECORD_COLUMNS)} FROM sensor_readings"""

DUPLICATE_ROWS = f"""
SELECT count(*) AS total_rows, count(DISTINCT row({sql.RECORD})) AS distinct_rows,
       total_rows - distinct_rows AS duplicate_rows
FROM sensor_readings"""

KEY_CARDINALITY = """
SELECT count(DISTINCT [sensor_id]) AS distinct_sensors, count(DISTINCT [equipment_id]) AS distinct_equipment
FROM sensor_readings"""


def _count_by(*keys: str) -> str:
    return (
        f"SELECT {', '.join(keys)}, count(*) AS count FROM sensor_readings GROUP BY ALL"
    )


OBSERVATIONS_PER_SENSOR = _count_by("sensor_id")
OBSERVATIONS_PER_EQUIPMENT = _count_by("equipment_id")
EQUIPMENT_CRITICALITY_COUNTS = _count_by("equipment_id", "equipment_criticality")
FAULT_STATUS_DISTRIBUTION = _count_by("fault_status")
FAILURE_TYPE_DISTRIBUTION = _count_by("failure_type")
FAULT_STATUS_BY_FAILURE_TYPE = _count_by("fault_status", "failure_type")
FAULT_BY_TRIGGER = _count_by("fault_detected", "predictive_maintenance_trigger")
FAILURE_TYPE_BY_TRIGGER = _count_by("failure_type", "predictive_maintenance_trigger")
FAULT_INDICATOR_VALUES = _count_by("fault_detected")
TRIGGER_INDICATOR_VALUES = _count_by("predictive_maintenance_trigger")

CATEGORICAL_DISTRIBUTIONS = "SELECT * FROM " + sql.union_over_fields(
    _count_by("'{0}' AS field_name", "{0} AS field_value"), CATEGORY_COLUMNS
)

_NOT_NULL = (
    "SELECT 'not_null', '{0}', count(*), count(*) - count({0}) FROM sensor_readings"
)
_IN_RANGE = """
SELECT 'in_range', measure_name,
       (SELECT count({0}) FROM sensor_readings),
       (SELECT count(*) FROM sensor_readings WHERE isnan({0}::DOUBLE) OR {0} < low_limit OR {0} > high_limit)
FROM measure_limits WHERE measure_name = '{0}'"""

QUALITY_RULE_REPORT = f"""
SELECT *, failed_rows = 0 AS passed
FROM ({sql.union_over_fields(_NOT_NULL, ("sensor_id", "reading_time", "equipment_id"))}
      UNION ALL {sql.union_over_fields(_IN_RANGE, NUMERIC_COLUMNS)}
      UNION ALL
      SELECT 'not_in_future', 'last_maintenance_date', count(*),
             {sql.count_where("last_maintenance_date > reading_time::DATE")}
      FROM sensor_readings WHERE last_maintenance_date IS NOT NULL AND reading_time IS NOT NULL
      UNION ALL
      SELECT 'one_per_time', 'sensor_id', count(*), count(*) - count(DISTINCT row(sensor_id, reading_time))
      FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
) AS rules(rule_name, field_name, checked_rows, failed_rows)"""

_VARIANT_COUNTS = sql.union_over_fields(
    _count_by("'{0}' AS field_name", "{0} AS variant"),
    ("equipment_id", *CATEGORY_COLUMNS),
)

LABEL_VARIANTS = f"""
SELECT field_name, variant, count AS variant_rows,
       first(variant) OVER alike AS usual_spelling, first(count) OVER alike AS usual_rows
FROM {_VARIANT_COUNTS}
WINDOW alike AS (PARTITION BY field_name, nfc_normalize({sql.normalize_label("variant")}) ORDER BY count DESC, variant)
QUALIFY variant != usual_spelling"""

ARRIVAL_COMPLETENESS = """
SELECT DISTINCT reading_day, days_late, count(*) OVER (PARTITION BY reading_day, days_late) AS arrived_rows,
       cume_dist() OVER (PARTITION BY reading_day ORDER BY days_late) AS complete_share
FROM (SELECT reading_time::DATE AS reading_day, greatest(arrived_at::DATE - reading_day, 0)::INTEGER AS days_late
      FROM sensor_readings WHERE reading_time IS NOT NULL)"""

_LEAKAGE = """
SELECT '{0}' AS field_name, coalesce(sum(n), 0)::BIGINT AS labelled_rows,
       sum(n / total * log2(n * total / (with_value * with_label))) AS mutual_information_bits,
       coalesce(sum(n) FILTER (label = 1 AND n = with_value), 0)::BIGINT AS always_trigger_rows
FROM (SELECT predictive_maintenance_trigger AS label, count(*) AS n, sum(n) OVER () AS total,
             sum(n) OVER (PARTITION BY {0}) AS with_value, sum(n) OVER (PARTITION BY label) AS with_label
      FROM sensor_readings WHERE label IN (0, 1) GROUP BY {0}, label)"""

TRIGGER_LEAKAGE_SCREEN = (
    f"SELECT * FROM {sql.union_over_fields(_LEAKAGE, CATEGORY_COLUMNS)}"
)

_CORRELATION = """
SELECT '{0[0]}' AS field_a, '{0[1]}' AS field_b, count(*) AS pair_rows,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM (SELECT {0[0]}::DOUBLE AS a, {0[1]}::DOUBLE AS b FROM sensor_readings) WHERE isfinite(a) AND isfinite(b)"""

_PAIRS = combinations((*MEASURE_COLUMNS, "fault_detected"), 2)

MEASURE_CORRELATIONS = f"SELECT * FROM {sql.union_over_fields(_CORRELATION, _PAIRS)}"

_WEEKLY_VALUES = """
SELECT '{0}' AS field_name, date_trunc('week', reading_time)::DATE AS week, {0}::DOUBLE AS value
FROM sensor_readings WHERE reading_time IS NOT NULL AND isfinite(value)"""

WEEKLY_MEASURE_DRIFT = f"""
WITH measured AS {sql.union_over_fields(_WEEKLY_VALUES, MEASURE_COLUMNS)},
sides AS (
    SELECT field_name, week AS week_start, value, 1 AS now FROM measured
    UNION ALL SELECT field_name, week + 7, value, 0 FROM measured
), shares AS (
    SELECT *, sum(now) OVER up_to / sum(now) OVER whole - sum(1 - now) OVER up_to / sum(1 - now) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY field_name, week_start), up_to AS (PARTITION BY field_name, week_start ORDER BY value)
)
SELECT field_name, week_start, sum(now)::BIGINT AS value_count, sum(1 - now)::BIGINT AS previous_count,
       max(abs(gap)) AS distance
FROM shares GROUP BY 1, 2 HAVING value_count > 0 AND previous_count > 0"""
