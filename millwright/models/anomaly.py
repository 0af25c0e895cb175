"""Anomaly scoring of readings against their equipment's healthy baseline of current, temperature and vibration."""

from pyspark.sql import DataFrame

from millwright.functions.covariance import DETERMINANT, dot, moments, solve_covariance
from millwright.functions.numeric import all_finite
from millwright.functions.sql import aliased_columns, present
from millwright.operators.skew import salted_join

_FIELDS = ("current_a", "temperature_c", "vibration_ms2")
_HAS_VALID_MEASUREMENTS = (
    f"{present('equipment_id', 'reading_time')} AND {all_finite(*_FIELDS)}"
)


def healthy_profiles(readings: DataFrame) -> DataFrame:
    """Compute per-equipment means and covariances of the three measurements over fault-free readings."""
    healthy = readings.filter(f"{_HAS_VALID_MEASUREMENTS} AND fault_detected = 0")
    return healthy.groupBy("equipment_id").agg(
        *aliased_columns(moments(_FIELDS), training_rows="count(*)")
    )


def anomaly_scores(
    readings: DataFrame,
    profiles: DataFrame,
    min_rows: int = 30,
    min_determinant: float = 1e-9,
) -> DataFrame:
    """Compute each reading's Mahalanobis ``distance`` from its equipment's profile.

    The distance is null if the profile has too few rows, or has constant or nearly collinear fields.
    """
    valid_readings = readings.filter(_HAS_VALID_MEASUREMENTS).select(
        "equipment_id", "sensor_id", "reading_time", *_FIELDS
    )
    deviations = [f"{field} - mean{index}" for index, field in enumerate(_FIELDS)]
    distance = f"sqrt(greatest({dot(deviations, solve_covariance(deviations))}, 0))"
    return salted_join(valid_readings, profiles, ["equipment_id"], "left").selectExpr(
        "equipment_id",
        "sensor_id",
        "reading_time",
        "coalesce(training_rows, 0) AS training_rows",
        f"IF(training_rows >= {min_rows} AND {DETERMINANT} >= {min_determinant}, {distance}, NULL) AS distance",
    )
