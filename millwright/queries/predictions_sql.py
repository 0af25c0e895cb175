"""DuckDB SQL equivalents of the ``queries.predictions`` queries that have a closed-form solution.

Both queries use Gaussian elimination on the covariance matrix, whereas the library inverts the correlation matrix.
"""

from millwright.queries import common_sql as sql

# Means, variances and covariances of columns a, b and c, plus the residual variance of b given a and of c given both.
_MOMENTS = """
    count(*) AS n, avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c,
    var_samp(a) AS aa, var_samp(b) AS bb, var_samp(c) AS cc,
    covar_samp(a, b) AS ab, covar_samp(a, c) AS ac, covar_samp(b, c) AS bc,
    bb - ab * ab / aa AS b_left, bc - ab * ac / aa AS bc_left, cc - ac * ac / aa - bc_left * bc_left / b_left AS c_left,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) AND min(c) < max(c) AND b_left > 0 THEN b_left / bb * c_left / cc END
        AS determinant"""

READING_ANOMALY_SCORES = f"""
WITH measured AS (
    SELECT *, current_a AS a, temperature_c::DOUBLE AS b, vibration_ms2 AS c FROM sensor_readings
    WHERE equipment_id IS NOT NULL AND isfinite(a) AND isfinite(b) AND isfinite(c)
), profiles AS (
    SELECT equipment_id, {_MOMENTS} FROM measured WHERE reading_time < {sql.CUTOFF} AND fault_detected = 0 GROUP BY 1
), residuals AS (
    SELECT *, a - mean_a AS u, b - mean_b - ab / aa * u AS v, c - mean_c - ac / aa * u - bc_left / b_left * v AS w
    FROM measured LEFT JOIN profiles USING (equipment_id) WHERE reading_time >= {sql.CUTOFF}
)
SELECT equipment_id, sensor_id, reading_time, coalesce(n, 0) AS training_rows,
       CASE WHEN n >= 30 AND determinant >= 1e-9 THEN sqrt(u * u / aa + v * v / b_left + w * w / c_left) END AS distance
FROM residuals"""

MAINTENANCE_COST_MODEL = f"""
WITH measured AS (
    SELECT *, repair_time_hours::DOUBLE AS a, temperature_c::DOUBLE AS b, vibration_ms2 AS c,
           maintenance_cost_usd::DOUBLE AS cost
    FROM sensor_readings WHERE isfinite(a) AND isfinite(b) AND isfinite(c) AND isfinite(cost)
), moments AS (
    SELECT equipment_criticality, {_MOMENTS}, avg(cost) AS mean_cost,
           CASE WHEN min(cost) < max(cost) THEN var_samp(cost) END AS cost_variance,
           covar_samp(a, cost) AS ay, covar_samp(b, cost) AS "by", covar_samp(c, cost) AS cy
    FROM measured GROUP BY 1 HAVING n >= 30
), slopes AS (
    SELECT *, "by" - ab / aa * ay AS by_left,
           CASE WHEN determinant > 1e-12 THEN (cy - ac / aa * ay - bc_left / b_left * by_left) / c_left END
               AS per_vibration,
           (by_left - bc_left * per_vibration) / b_left AS per_degree,
           (ay - ab * per_degree - ac * per_vibration) / aa AS per_repair_hour
    FROM moments
)
SELECT equipment_criticality, n AS training_rows,
       mean_cost - per_repair_hour * mean_a - per_degree * mean_b - per_vibration * mean_c AS intercept,
       per_repair_hour, per_degree, per_vibration,
       (per_repair_hour * ay + per_degree * "by" + per_vibration * cy) / cost_variance AS r_squared
FROM slopes"""
