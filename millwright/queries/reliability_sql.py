"""DuckDB SQL equivalents of the ``queries.reliability`` queries, using plain window functions and joins."""

from millwright.queries import common_sql as sql

_TIMESTAMPED_READINGS = (
    "(FROM sensor_readings WHERE equipment_id IS NOT NULL AND reading_time IS NOT NULL)"
)

_READINGS_BY_TIMESTAMP = f"""(
    SELECT equipment_id, reading_time, {sql.FAULT_ROWS} > 0 AS faulty,
           {sql.count_where("predictive_maintenance_trigger = 1")} > 0 AS warning,
           lag(faulty) OVER in_order AS was_faulty, lead(reading_time) OVER in_order AS next_at
    FROM {_TIMESTAMPED_READINGS} GROUP BY 1, 2 WINDOW in_order AS (PARTITION BY equipment_id ORDER BY reading_time))"""


def _hours(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


FAULT_PARETO = f"""
SELECT equipment_id, {sql.FAULT_ROWS} AS fault_rows, row_number() OVER ranking AS place,
       sum(fault_rows) OVER ranking / nullif(sum(fault_rows) OVER (), 0) AS cumulative_share
FROM sensor_readings WHERE equipment_id IS NOT NULL GROUP BY 1
WINDOW ranking AS (ORDER BY fault_rows DESC, equipment_id)"""

EQUIPMENT_FAULT_TREND = f"""
SELECT equipment_id, reading_time::DATE AS reading_day, count(*) AS observations, {sql.FAULT_ROWS} AS fault_rows,
       max(temperature_c) AS max_temperature_c, avg(vibration_ms2) AS avg_vibration_ms2,
       sum(fault_rows) OVER week / sum(observations) OVER week AS fault_share_7d
FROM {_TIMESTAMPED_READINGS} GROUP BY 1, 2
WINDOW week AS (PARTITION BY equipment_id ORDER BY reading_day RANGE INTERVAL 6 DAYS PRECEDING)"""

FAULT_EPISODES = f"""
SELECT equipment_id, min(reading_time) AS started_at, max(reading_time) AS last_fault_at, count(*) AS moments,
       last(next_at ORDER BY reading_time) AS recovered_at, {_hours("started_at", "recovered_at")} AS duration_hours
FROM (SELECT *, sum((NOT faulty)::INTEGER) OVER (PARTITION BY equipment_id ORDER BY reading_time) AS healthy_so_far
      FROM {_READINGS_BY_TIMESTAMP})
WHERE faulty GROUP BY equipment_id, healthy_so_far"""

EQUIPMENT_AVAILABILITY = f"""
SELECT equipment_id,
       coalesce(sum({_hours("reading_time", "next_at")}) FILTER (NOT faulty), 0) AS uptime_hours,
       coalesce(sum({_hours("reading_time", "next_at")}) FILTER (faulty), 0) AS downtime_hours,
       {sql.count_where("faulty AND NOT was_faulty")} AS failures,
       {sql.count_where("was_faulty AND NOT faulty")} AS recoveries,
       uptime_hours / nullif(failures, 0) AS mtbf_hours, downtime_hours / nullif(recoveries, 0) AS mttr_hours,
       uptime_hours / nullif(uptime_hours + downtime_hours, 0) AS availability
FROM {_READINGS_BY_TIMESTAMP} GROUP BY 1"""

EQUIPMENT_UTILISATION = f"""
WITH spells AS (
    SELECT equipment_id, min({sql.normalize_label("operational_status")}) AS status, lead(status) OVER in_order AS next_status,
           {_hours("reading_time", "lead(reading_time) OVER in_order")} AS hours
    FROM {_TIMESTAMPED_READINGS} WHERE operational_status IS NOT NULL GROUP BY equipment_id, reading_time
    WINDOW in_order AS (PARTITION BY equipment_id ORDER BY reading_time)
)
SELECT equipment_id,
       coalesce(sum(hours) FILTER (status = 'running'), 0) AS running_hours,
       coalesce(sum(hours) FILTER (status = 'idle'), 0) AS idle_hours,
       coalesce(sum(hours) FILTER (status = 'stopped'), 0) AS stopped_hours,
       coalesce(sum(hours) FILTER (status = 'servicing'), 0) AS servicing_hours,
       coalesce(sum(hours) FILTER (status NOT IN ('running', 'idle', 'stopped', 'servicing')), 0) AS other_hours,
       running_hours / nullif(sum(hours), 0) AS utilisation,
       {sql.count_where("status = 'running' AND next_status != status")} AS halts
FROM spells GROUP BY 1"""

TRIGGER_LEAD_TIME = f"""
WITH moments AS {_READINGS_BY_TIMESTAMP}
SELECT onset.equipment_id, onset.reading_time AS onset_at, count(earlier.reading_time) AS warnings,
       min(earlier.reading_time) AS first_warning_at, {_hours("first_warning_at", "onset_at")} AS lead_hours
FROM (FROM moments WHERE faulty AND was_faulty IS NOT TRUE) AS onset
LEFT JOIN (FROM moments WHERE warning) AS earlier
  ON earlier.equipment_id = onset.equipment_id
 AND earlier.reading_time < onset.reading_time AND earlier.reading_time >= onset.reading_time - INTERVAL 48 HOURS
GROUP BY 1, 2"""

CRITICALITY_HISTORY = f"""
WITH changes AS (
    SELECT equipment_id, reading_time, min(equipment_criticality) AS rating
    FROM {_TIMESTAMPED_READINGS} WHERE equipment_criticality IS NOT NULL GROUP BY 1, 2
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY equipment_id ORDER BY reading_time)
)
SELECT equipment_id, row_number() OVER in_order AS version, rating AS equipment_criticality,
       reading_time AS valid_from, lead(reading_time) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY equipment_id ORDER BY reading_time)"""

_SERVICED_READINGS = "(FROM sensor_readings WHERE equipment_id IS NOT NULL AND last_maintenance_date IS NOT NULL)"

MAINTENANCE_EVENT_LOG = f"""
SELECT equipment_id, last_maintenance_date AS service_date, count(*) AS observations,
       first(maintenance_type ORDER BY uses DESC, maintenance_type) AS maintenance_type,
       {sql.round_two_places("sum(maintenance_cost_usd)::DOUBLE / count(maintenance_cost_usd)")} AS avg_maintenance_cost_usd,
       {sql.round_two_places("sum(repair_time_hours)::DOUBLE / count(repair_time_hours)")} AS avg_repair_time_hours,
       (service_date - lag(service_date) OVER (PARTITION BY equipment_id ORDER BY service_date))::INTEGER
           AS days_since_previous
FROM (SELECT *,
             count(maintenance_type) OVER (PARTITION BY equipment_id, last_maintenance_date, maintenance_type) AS uses
      FROM {_SERVICED_READINGS})
GROUP BY 1, 2"""

SERVICE_SCHEDULE = f"""
WITH services AS (
    SELECT equipment_id, last_maintenance_date AS day,
           day - lag(day) OVER (PARTITION BY equipment_id ORDER BY day) AS days_between
    FROM {_TIMESTAMPED_READINGS} WHERE last_maintenance_date <= reading_time::DATE GROUP BY 1, 2
)
SELECT equipment_id, as_of, count(day) AS services, max(day) AS last_service_on,
       ceil(median(days_between))::INTEGER AS usual_days, last_service_on + usual_days AS due_on,
       CASE WHEN due_on IS NOT NULL THEN greatest(as_of - due_on, 0) END::INTEGER AS days_overdue
FROM (SELECT equipment_id, max(reading_time)::DATE AS as_of FROM {_TIMESTAMPED_READINGS} GROUP BY 1)
LEFT JOIN services USING (equipment_id) GROUP BY 1, 2"""

MAINTENANCE_EFFECT = f"""
WITH services AS (SELECT DISTINCT equipment_id, last_maintenance_date AS service_date FROM {_SERVICED_READINGS}),
around AS (
    SELECT services.*, reading_time::DATE - service_date AS days, vibration_ms2,
           (fault_detected IS NOT DISTINCT FROM 1)::INTEGER AS faulty
    FROM services LEFT JOIN sensor_readings
      ON sensor_readings.equipment_id = services.equipment_id
     AND reading_time::DATE BETWEEN service_date - 7 AND service_date + 7
)
SELECT equipment_id, service_date,
       {sql.count_where("days < 0")} AS rows_before, {sql.count_where("days > 0")} AS rows_after,
       avg(faulty) FILTER (days < 0) AS fault_share_before, avg(faulty) FILTER (days > 0) AS fault_share_after,
       avg(vibration_ms2) FILTER (days < 0) AS vibration_before, avg(vibration_ms2) FILTER (days > 0) AS vibration_after
FROM around GROUP BY 1, 2"""

FAULT_FREE_SURVIVAL = f"""
WITH cycles AS (
    SELECT min(age) FILTER (fault_detected = 1) AS fault_age, coalesce(fault_age, max(age)) AS age_days
    FROM (SELECT *, (reading_time::DATE - last_maintenance_date)::INTEGER AS age FROM {_TIMESTAMPED_READINGS})
    WHERE age > 0 GROUP BY equipment_id, last_maintenance_date
), ages AS (
    SELECT age_days, (SELECT count(*) FROM cycles AS later WHERE later.age_days >= cycles.age_days) AS at_risk,
           count(fault_age) AS faulted, count(*) - count(fault_age) AS censored
    FROM cycles GROUP BY 1
)
SELECT *, product(1 - faulted / at_risk) OVER (ORDER BY age_days) AS survival FROM ages"""

ROLLING_VIBRATION_ALERTS = f"""
SELECT equipment_id, sensor_id, reading_time, vibration_ms2, count(*) OVER baseline AS baseline_rows,
       avg(vibration_ms2) OVER baseline AS baseline_mean, stddev_samp(vibration_ms2) OVER baseline AS baseline_stddev
FROM {_TIMESTAMPED_READINGS} WHERE isfinite(vibration_ms2)
WINDOW baseline AS (PARTITION BY equipment_id ORDER BY reading_time
                    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY baseline_rows >= 10 AND vibration_ms2 > baseline_mean + 3 * baseline_stddev"""

VIBRATION_BASELINES = """
WITH RECURSIVE passes AS (
    SELECT equipment_id, count(*) AS readings, list(vibration_ms2) AS kept
    FROM sensor_readings WHERE equipment_id IS NOT NULL AND isfinite(vibration_ms2) GROUP BY 1
    UNION ALL
    SELECT equipment_id, readings, [v FOR v IN kept IF abs(v - mean) <= 3 * stddev] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS stddev FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT equipment_id, len(kept) AS kept_rows, readings - len(kept) AS removed_rows,
       list_avg(kept) AS baseline_mean, list_stddev_pop(kept) AS baseline_stddev
FROM passes QUALIFY kept_rows = min(kept_rows) OVER (PARTITION BY equipment_id)"""

SENSOR_REPORTING_GAPS = """
WITH silences AS (
    SELECT sensor_id, reading_time AS gap_start,
           lead(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL GROUP BY 1, 2
)
SELECT sensor_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM (SELECT *, median(micros::DOUBLE) OVER (PARTITION BY sensor_id) AS usual FROM silences) WHERE micros > 3 * usual"""

STUCK_SENSORS = """
WITH reports AS (
    SELECT sensor_id, reading_time,
           CASE count(DISTINCT vibration_ms2) WHEN 1 THEN max(vibration_ms2) END AS stuck_value,
           lead(reading_time) OVER in_order AS next_at,
           row_number() OVER in_order - row_number() OVER (PARTITION BY sensor_id, stuck_value ORDER BY reading_time)
               AS others_before
    FROM (FROM sensor_readings UNION ALL FROM logger_readings)
    WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL AND vibration_ms2 IS NOT NULL
    GROUP BY 1, 2 WINDOW in_order AS (PARTITION BY sensor_id ORDER BY reading_time)
)
SELECT sensor_id, min(reading_time) AS started_at, max(reading_time) AS last_at, count(*) AS reports, stuck_value,
       last(next_at ORDER BY reading_time) AS freed_at
FROM reports WHERE stuck_value IS NOT NULL GROUP BY sensor_id, stuck_value, others_before HAVING count(*) >= 3"""

_WITHIN_RADIUS = """
    b.x BETWEEN a.x::BIGINT - 10 AND a.x::BIGINT + 10
    AND (a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2 + (a.z::DOUBLE - b.z) ** 2 <= 100"""

NEIGHBOUR_FAULT_PAIRS = f"""
WITH faults AS (
    SELECT DISTINCT equipment_id, date_trunc('hour', reading_time) AS hour, x, y, z
    FROM {_TIMESTAMPED_READINGS} WHERE fault_detected = 1
)
SELECT a.equipment_id AS equipment_a, b.equipment_id AS equipment_b, count(DISTINCT a.hour) AS shared_hours,
       min(a.hour) AS first_hour, max(a.hour) AS last_hour
FROM faults AS a JOIN faults AS b ON a.hour = b.hour AND a.equipment_id < b.equipment_id AND {_WITHIN_RADIUS}
GROUP BY 1, 2"""

FAULT_HOTSPOTS = f"""
WITH RECURSIVE prone AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY x, y, z) AS id
    FROM (SELECT x, y, z, count(*) AS observations, {sql.FAULT_ROWS} AS fault_rows FROM sensor_readings
          WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY 1, 2, 3)
    WHERE 10 * fault_rows >= observations
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM prone AS a JOIN prone AS b ON {_WITHIN_RADIUS}
), reachable AS (
    SELECT id, id AS reached FROM prone UNION SELECT id, there FROM reachable JOIN links ON here = reached
)
SELECT prone.* EXCLUDE (id), origin.x AS hotspot_x, origin.y AS hotspot_y, origin.z AS hotspot_z, hotspot_size
FROM prone
JOIN (SELECT id, min(reached) AS smallest, count(*) AS hotspot_size FROM reachable GROUP BY 1) USING (id)
JOIN prone AS origin ON origin.id = smallest"""

_SERIES_COLUMNS = ("temperature_c", "vibration_ms2", "current_a")
_POINTS = f"""
    SELECT equipment_id, '{{0}}' AS measure, reading_time AS time, avg(DISTINCT {{0}}::DOUBLE) AS value
    FROM {_TIMESTAMPED_READINGS} WHERE isfinite({{0}}::DOUBLE) GROUP BY ALL"""

EQUIPMENT_HOURLY_SERIES = f"""
WITH points AS {sql.union_over_fields(_POINTS, _SERIES_COLUMNS)},
hours AS (
    SELECT equipment_id, min(reading_time) AS first_at,
           unnest(generate_series(date_trunc('hour', first_at), max(reading_time), INTERVAL 1 HOUR)) AS grid_time
    FROM {_TIMESTAMPED_READINGS} GROUP BY 1
),
bridges AS (
    SELECT *, lead(time) OVER in_order AS next_time, lead(value) OVER in_order AS next_value FROM points
    WINDOW in_order AS (PARTITION BY equipment_id, measure ORDER BY time) QUALIFY next_time <= time + INTERVAL 24 HOUR
),
filled AS (
    SELECT equipment_id, measure, time AS grid_time, value FROM points
    UNION ALL
    SELECT equipment_id, measure, grid_time,
           value + (next_value - value) * (epoch_us(grid_time - time) / epoch_us(next_time - time))
    FROM bridges, unnest(generate_series(date_trunc('hour', time), next_time, INTERVAL 1 HOUR)) AS grid(grid_time)
    WHERE time < grid_time AND grid_time < next_time
)
SELECT equipment_id, grid_time, {", ".join(f"max(value) FILTER (measure = '{name}') AS {name}" for name in _SERIES_COLUMNS)}
FROM hours LEFT JOIN filled USING (equipment_id, grid_time) WHERE grid_time >= first_at GROUP BY 1, 2"""
