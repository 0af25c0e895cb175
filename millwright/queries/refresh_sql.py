"""DuckDB SQL equivalents of the ``queries.refresh`` queries."""

from millwright.queries import common_sql as sql
from millwright.record import FIELDS

FULL_REFRESH = f"""
WITH silver AS MATERIALIZED {sql.CSV_RECORDS}
SELECT unnest(['silver', 'gold_equipment', 'bi_equipment', 'gold_failure', 'bi_failure', 'criticality_analysis'])
           AS output_name,
       unnest([observations, pairs, pairs, types, types, criticalities]) AS row_count,
       observations, total_faults, maintenance_triggers
FROM (SELECT count(*) AS observations, {sql.FAULTS}, {sql.TRIGGERS},
             count(DISTINCT [equipment_id, equipment_criticality]) AS pairs,
             count(DISTINCT [failure_type]) AS types,
             count(DISTINCT [equipment_criticality]) AS criticalities
      FROM silver)"""

CSV_SCAN_TYPED = f"""FROM {sql.CSV_RECORDS} AS raw({", ".join(f'"{field.header}"' for field in FIELDS)})"""

NORMALIZE_COLUMN_NAMES = f"""
SELECT * RENAME (vibration_ms2 AS "vibration_m/s2",
                 repair_time_hours AS repair_time_hrs,
                 maintenance_cost_usd AS maintenance_costs_usd)
FROM {sql.CSV_RECORDS}"""

CANONICAL_COLUMN_NAMES = f"SELECT * FROM {sql.CSV_RECORDS}"

FAULT_FLAG = f"SELECT sensor_id, reading_time, equipment_id, fault_detected, {sql.FAULT_FLAG} FROM sensor_readings"

MAINTENANCE_TRIGGER_FLAG = f"""
SELECT sensor_id, reading_time, equipment_id, predictive_maintenance_trigger, {sql.TRIGGER_FLAG} FROM sensor_readings"""

TEMPERATURE_DIFFERENCE = f"""
SELECT sensor_id, reading_time, equipment_id, temperature_c, ambient_temperature_c, {sql.DIFFERENCE}
FROM sensor_readings"""

SILVER_REFRESH = f"SELECT *, {sql.DERIVED_COLUMNS} FROM {sql.CSV_RECORDS}"
SILVER_SQL_VIEW = SILVER_REFRESH

EQUIPMENT_SUMMARY = f"SELECT * FROM {sql.equipment_summary_sql(sql.CSV_RECORDS)}"
FAILURE_SUMMARY = f"SELECT * FROM {sql.failure_summary_sql(sql.CSV_RECORDS)}"

CRITICALITY_ANALYSIS = f"""
SELECT equipment_criticality, count(*) AS total_records, {sql.FAULTS},
       (sign(total_faults) * ((20000 * abs(total_faults) + total_records) // (2 * total_records)) * 0.01)
           ::DECIMAL(27, 2) AS fault_rate_pct,
       {sql.TRIGGERS}
FROM {sql.CSV_RECORDS} GROUP BY 1"""

SILVER_PARQUET_SINK = f"SELECT {sql.RECORD}, {sql.DERIVED_COLUMNS} FROM sensor_readings"
EQUIPMENT_PARQUET_SINK = f"SELECT * FROM {sql.equipment_summary_sql()}"
FAILURE_PARQUET_SINK = f"SELECT * FROM {sql.failure_summary_sql()}"


def _csv_export_sql(summary_sql: str, *keys: str) -> str:
    order_by = ", ".join(f"s.{key} NULLS FIRST" for key in keys)
    trim_pattern = r"'^[ \t-\r]+|[ \t-\r]+$'"
    trimmed_keys = ", ".join(
        f"nullif(regexp_replace({key}, {trim_pattern}, '', 'g'), '') AS {key}"
        for key in keys
    )
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS row_no, * REPLACE ({trimmed_keys}) FROM {summary_sql} AS s"


EQUIPMENT_CSV_EXPORT = _csv_export_sql(
    sql.equipment_summary_sql(), "equipment_id", "equipment_criticality"
)
FAILURE_CSV_EXPORT = _csv_export_sql(sql.failure_summary_sql(), "failure_type")

_COUNTS = f"count(*) AS total_records, {sql.FAULTS}, {sql.TRIGGERS} FROM sensor_readings GROUP BY ALL"

SUMMARY_PREVIEW = f"""
SELECT summary_name,
       (row_number() OVER (
           PARTITION BY summary_name
           ORDER BY equipment_id NULLS FIRST, equipment_criticality NULLS FIRST, failure_type NULLS FIRST
       ))::INTEGER AS row_no,
       equipment_id, equipment_criticality, failure_type, total_records, total_faults, maintenance_triggers
FROM (SELECT 'equipment' AS summary_name, equipment_id, equipment_criticality, {_COUNTS}
      UNION ALL BY NAME SELECT 'failure' AS summary_name, failure_type, {_COUNTS}
      UNION ALL BY NAME SELECT 'criticality' AS summary_name, equipment_criticality, {_COUNTS})
QUALIFY row_no <= CASE summary_name WHEN 'equipment' THEN 50 ELSE 20 END"""
