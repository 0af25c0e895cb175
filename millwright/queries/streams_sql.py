"""DuckDB batch SQL equivalents of the final results of ``queries.streams``."""

from millwright.queries import common_sql as sql

_TIMESTAMPED_READINGS = (
    "(FROM sensor_readings WHERE equipment_id IS NOT NULL AND reading_time IS NOT NULL)"
)

STREAM_SILVER_INGEST = f"SELECT *, {sql.DERIVED_COLUMNS} FROM {sql.CSV_RECORDS}"

STREAM_DEDUP_READINGS = f"SELECT DISTINCT {sql.RECORD} FROM sensor_readings"

STREAM_EQUIPMENT_SUMMARY = f"SELECT * FROM {sql.equipment_summary_sql()}"

_STATE_COLUMNS = "reading_time arrived_at sensor_id operational_status fault_status temperature_c vibration_ms2".split()

STREAM_EQUIPMENT_STATE = f"""
SELECT equipment_id, {", ".join(_STATE_COLUMNS)},
       max(reading_time) FILTER (fault_detected = 1) OVER (PARTITION BY equipment_id) AS last_fault_at
FROM {_TIMESTAMPED_READINGS}
QUALIFY row_number() OVER (
    PARTITION BY equipment_id ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _STATE_COLUMNS)}) = 1"""

STREAM_HOURLY_FAULTS = f"""
SELECT date_trunc('hour', reading_time) AS window_start, equipment_criticality, count(*) AS observations,
       {sql.FAULTS}, {sql.TRIGGERS}, max(temperature_c) AS max_temperature_c
FROM sensor_readings WHERE arrived_at <= reading_time + INTERVAL 2 HOURS GROUP BY 1, 2"""

STREAM_FAULT_INCIDENTS = f"""
WITH faults AS (
    SELECT *, reading_time > lag(reading_time) OVER (PARTITION BY equipment_id ORDER BY reading_time)
                             + INTERVAL 6 HOURS AS opens
    FROM {_TIMESTAMPED_READINGS} WHERE fault_detected = 1
)
SELECT equipment_id, min(reading_time) AS opened_at, max(reading_time) AS last_fault_at, count(*) AS fault_rows,
       max(vibration_ms2) AS peak_vibration_ms2
FROM (SELECT *, {sql.count_where("opens")} OVER (PARTITION BY equipment_id ORDER BY reading_time) AS incident
      FROM faults)
GROUP BY equipment_id, incident"""

STREAM_TRIGGER_FOLLOWUP = f"""
SELECT triggers.equipment_id, trigger_at, min(faults.reading_time) AS fault_at, fault_at IS NOT NULL AS confirmed
FROM (SELECT DISTINCT equipment_id, reading_time AS trigger_at FROM {_TIMESTAMPED_READINGS} WHERE predictive_maintenance_trigger = 1)
    AS triggers
LEFT JOIN (FROM sensor_readings WHERE fault_detected = 1) AS faults
  ON faults.equipment_id = triggers.equipment_id
 AND faults.reading_time BETWEEN trigger_at AND trigger_at + INTERVAL 24 HOURS
GROUP BY 1, 2"""
