"""Stateless DuckDB reference queries for ``queries.loading``."""

from millwright.queries import common_sql as sql
from millwright.record import FIELDS, RECORD_COLUMNS

_TYPE_MISMATCHES = ", ".join(
    f"fields[{position}] IS NOT NULL AND {sql.parse_as(f'fields[{position}]', field.type)} IS NULL"
    for position, field in enumerate(FIELDS, 1)
)

CSV_QUARANTINE_LOAD = f"""
SELECT file_id, line_no,
       CASE WHEN len(fields) != 27 THEN 'field_count' WHEN ill_typed > 0 THEN 'ill_typed' ELSE 'missing_key' END
           AS reason,
       CASE WHEN len(fields) = 27 THEN coalesce(ill_typed, missing) END::INTEGER AS field_no, line_text
FROM (SELECT *, list_position([{_TYPE_MISMATCHES}], true) AS ill_typed,
             [place FOR place IN [1, 2, 9] IF fields[place] IS NULL][1] AS missing
      FROM {sql.SPLIT_LINES})
WHERE len(fields) != 27 OR ill_typed > 0 OR missing > 0"""

SILVER_DEDUP = f"""
SELECT {sql.RECORD}, arrived_at, count(*) OVER (PARTITION BY sensor_id, reading_time) AS copies
FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, reading_time
    ORDER BY arrived_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in RECORD_COLUMNS[2:])}) = 1"""

SILVER_PARTITIONED_WRITE = f"""
SELECT reading_time::DATE AS reading_day, count(*) AS row_count, {sql.FAULT_ROWS} AS flagged_faults,
       {sql.count_where("predictive_maintenance_trigger = 1")} AS flagged_triggers,
       sum(temperature_difference_c)::BIGINT AS temperature_difference_sum
FROM (SELECT *, {sql.DIFFERENCE} FROM sensor_readings) GROUP BY 1"""

INCREMENTAL_FILE_LOAD = f"""
WITH winners AS (
    SELECT file_name, file_id, count(*) OVER (PARTITION BY file_name) AS deliveries FROM sensor_csv_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT file_name, winners.file_id, deliveries, count(records.file_id) AS row_count, {sql.FAULTS},
       max("timestamp") AS latest_reading
FROM winners LEFT JOIN {sql.DELIVERED_RECORDS} AS records ON records.file_id = winners.file_id GROUP BY 1, 2, 3"""

LATE_ROWS_BACKFILL = f"""
SELECT reading_day,
       CASE WHEN rows_before = 0 THEN 'new' WHEN rows_added = 0 THEN 'untouched' ELSE 'restated' END AS action,
       * EXCLUDE (reading_day)
FROM (SELECT reading_time::DATE AS reading_day,
             {sql.count_where(f"arrived_at < {sql.CUTOFF}")} AS rows_before, count(*) - rows_before AS rows_added,
             (sum(fault_detected) FILTER (arrived_at < {sql.CUTOFF}))::BIGINT AS faults_before,
             sum(fault_detected)::BIGINT AS faults_after
      FROM sensor_readings GROUP BY 1)"""

CORRECTIONS_MERGE = f"""
WITH winners AS (
    SELECT * FROM reading_corrections
    WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY sensor_id, reading_time ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT {sql.RECORD}, change_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT {sql.RECORD}, NULL FROM sensor_readings ANTI JOIN winners USING (sensor_id, reading_time)"""

GOLD_INCREMENTAL_UPDATE = f"""
WITH runs AS (
    SELECT DISTINCT date_trunc('week', arrived_at)::DATE AS run_week,
           equipment_id AS id, equipment_criticality AS rating
    FROM sensor_readings
)
SELECT run_week, equipment_id, equipment_criticality, {sql.EQUIPMENT_MEASURES}
FROM runs JOIN sensor_readings
  ON equipment_id IS NOT DISTINCT FROM id AND equipment_criticality IS NOT DISTINCT FROM rating
 AND arrived_at < run_week + 7
GROUP BY 1, 2, 3"""

WAREHOUSE_GOLD_SYNC = f"""
WITH old AS {sql.equipment_summary_sql()}, new AS {sql.equipment_summary_sql(f"({CORRECTIONS_MERGE})")}
SELECT CASE WHEN EXISTS (
           FROM old WHERE old.equipment_id IS NOT DISTINCT FROM changed.equipment_id
                      AND old.equipment_criticality IS NOT DISTINCT FROM changed.equipment_criticality
       ) THEN 'update' ELSE 'insert' END AS action, *
FROM (FROM new EXCEPT FROM old) AS changed
UNION ALL BY NAME
SELECT 'delete' AS action, *
FROM (SELECT equipment_id, equipment_criticality FROM old EXCEPT SELECT equipment_id, equipment_criticality FROM new)"""

_PHASE = f"""
SELECT '{{0[0]}}' AS phase, unnest(['silver', 'gold_equipment', 'gold_failure']) AS output_name,
       unnest([count(*), count(DISTINCT [equipment_id, equipment_criticality]), count(DISTINCT [failure_type])])
           AS row_count,
       count(*) AS observations, {sql.FAULTS}
FROM sensor_readings WHERE {{0[1]}}"""

REFRESH_RESTART = "SELECT * FROM " + sql.union_over_fields(
    _PHASE, [("stopped", f"arrived_at < {sql.CUTOFF}"), ("restarted", "true")]
)
