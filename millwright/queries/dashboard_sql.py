"""DuckDB reference queries for ``queries.dashboard``."""

from millwright.queries import common_sql as sql

_EQUIPMENT = sql.equipment_summary_sql()
_FAILURES = sql.failure_summary_sql()


def _exact_mean(column: str) -> str:
    scaled_sum = f"sum(round({column} * 100)::HUGEINT)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + count({column})) // (2 * count({column}))))::DOUBLE / 100"


_MEAN_RATE = f"{_exact_mean('fault_rate_pct')} AS avg_fault_rate_pct"
_MEAN_COST = f"{_exact_mean('avg_maintenance_cost_usd')} AS avg_maintenance_cost_usd"

CRITICALITY_SLICE = (
    f"SELECT * FROM {_EQUIPMENT} WHERE equipment_criticality IN ('High', 'Medium')"
)

KPI_TOTAL_FAULTS = f"SELECT {sql.FAULTS} FROM sensor_readings"
KPI_MAINTENANCE_TRIGGERS = f"SELECT {sql.TRIGGERS} FROM sensor_readings"
KPI_AVG_FAULT_RATE = f"SELECT {_MEAN_RATE} FROM {_EQUIPMENT}"
KPI_AVG_MAINTENANCE_COST = f"SELECT {_MEAN_COST} FROM {_EQUIPMENT}"

FAULTS_BY_EQUIPMENT = (
    f"SELECT equipment_id, {sql.FAULTS} FROM sensor_readings GROUP BY 1"
)
COST_BY_CRITICALITY = (
    f"SELECT equipment_criticality, {_MEAN_COST} FROM {_EQUIPMENT} GROUP BY 1"
)

DASHBOARD_OVERVIEW = f"""
SELECT grouping(equipment_criticality) = 1 AS is_total, equipment_criticality,
       coalesce(sum(total_observations), 0)::BIGINT AS total_observations,
       sum(total_faults)::BIGINT AS total_faults, sum(maintenance_triggers)::BIGINT AS maintenance_triggers,
       {_MEAN_RATE}, 100 * sum(total_faults) / sum(total_observations) AS pooled_fault_rate_pct, {_MEAN_COST}
FROM {_EQUIPMENT} GROUP BY ROLLUP (equipment_criticality)"""

_EQUIPMENT_VISUAL = f"""
SELECT '{{0[0]}}' AS visual, grouping(choice) = 1 AS is_total, choice AS equipment_criticality,
       {{0[1]}}::VARCHAR AS category, ({{0[2]}})::DOUBLE AS value
FROM (SELECT *, equipment_criticality AS choice FROM {_EQUIPMENT}) GROUP BY ROLLUP (choice) {{0[3]}}"""
_EQUIPMENT_VISUALS = [
    ("kpi_total_faults", "NULL", "sum(total_faults)", ""),
    ("kpi_maintenance_triggers", "NULL", "sum(maintenance_triggers)", ""),
    ("kpi_avg_fault_rate", "NULL", _exact_mean("fault_rate_pct"), ""),
    ("faults_by_equipment", "equipment_id", "sum(total_faults)", ", equipment_id"),
    (
        "cost_by_criticality",
        "equipment_criticality",
        _exact_mean("avg_maintenance_cost_usd"),
        ", category",
    ),
]
_FAILURE_VISUAL = (
    f"SELECT '{{0[0]}}', true, NULL, failure_type, {{0[1]}} FROM {_FAILURES}"
)
_FAILURE_VISUALS = [
    ("failure_type_distribution", "total_records"),
    ("repair_time_by_failure_type", "avg_repair_time_hours"),
    ("vibration_by_failure_type", "avg_vibration_ms2"),
    ("temperature_by_failure_type", "avg_temperature_c"),
    ("triggers_by_failure_type", "maintenance_triggers"),
]

DASHBOARD_REFRESH = f"""
FROM {sql.union_over_fields(_EQUIPMENT_VISUAL, _EQUIPMENT_VISUALS)}
UNION ALL FROM {sql.union_over_fields(_FAILURE_VISUAL, _FAILURE_VISUALS)}"""

WORST_EQUIPMENT = f"""
SELECT equipment_criticality,
       (row_number() OVER (PARTITION BY equipment_criticality ORDER BY total_faults DESC, equipment_id))::INTEGER
           AS place,
       equipment_id, total_observations, total_faults, avg_maintenance_cost_usd
FROM {_EQUIPMENT} WHERE equipment_id IS NOT NULL AND total_faults > 0 QUALIFY place <= 10"""

FAILURE_TYPE_SHARE = """
SELECT failure_type, count(*) AS total_records, 100 * total_records / sum(total_records) OVER () AS share_pct
FROM sensor_readings GROUP BY 1"""

REPAIR_TIME_BY_FAILURE_TYPE = (
    f"SELECT failure_type, avg_repair_time_hours FROM {_FAILURES}"
)
VIBRATION_BY_FAILURE_TYPE = f"SELECT failure_type, avg_vibration_ms2 FROM {_FAILURES}"
TEMPERATURE_BY_FAILURE_TYPE = f"SELECT failure_type, avg_temperature_c FROM {_FAILURES}"
TRIGGERS_BY_FAILURE_TYPE = f"SELECT failure_type, maintenance_triggers FROM {_FAILURES}"

FAILURE_CRITICALITY_CUBE = f"""
SELECT ['both', 'failure', 'criticality', 'total'][grouping(failure_type, equipment_criticality) + 1] AS grain,
       failure_type, equipment_criticality, {sql.FAILURE_MEASURES}
FROM sensor_readings GROUP BY CUBE (failure_type, equipment_criticality) HAVING total_records > 0"""

FAULT_RATE_BY_TEMPERATURE_BAND = f"""
SELECT equipment_criticality, (floor((temperature_c::BIGINT - ambient_temperature_c) / 5) * 5)::BIGINT AS band_c,
       count(*) AS observations, {sql.FAULT_ROWS} AS fault_rows,
       {sql.count_where("predictive_maintenance_trigger = 1")} AS trigger_rows, fault_rows / observations AS fault_share
FROM sensor_readings GROUP BY 1, 2"""
