"""Linear regression of maintenance cost, fitted separately for each criticality level."""

from pyspark.sql import DataFrame

from millwright.functions.covariance import (
    DETERMINANT,
    sample_stddev,
    dot,
    moments,
    solve_covariance,
)
from millwright.functions.numeric import all_finite
from millwright.functions.sql import aliased_columns

_COST_COLUMN = "maintenance_cost_usd"
_SLOPES = {
    "per_repair_hour": "repair_time_hours",
    "per_degree": "temperature_c",
    "per_vibration": "vibration_ms2",
}

# Below this determinant, the predictors are collinear to within floating-point error.
_SINGULARITY_THRESHOLD = 1e-12


def fit_cost_model(
    readings: DataFrame, group_column: str = "equipment_criticality", min_rows: int = 30
) -> DataFrame:
    """Fit cost on repair time, temperature and vibration by least squares. Coefficients are null if not unique.

    A single aggregation computes every group's covariances, and each group is then solved within its own row.
    """
    predictors = list(_SLOPES.values())
    covariances = {
        f"cost_with_{field}": f"covar_samp({field}, {_COST_COLUMN})"
        for field in predictors
    }
    group_stats = (
        readings.filter(all_finite(_COST_COLUMN, *predictors))
        .groupBy(group_column)
        .agg(
            *aliased_columns(moments(predictors)),
            *aliased_columns(
                covariances,
                training_rows="count(*)",
                cost_mean=f"avg({_COST_COLUMN})",
                cost_sd=sample_stddev(_COST_COLUMN),
            ),
        )
        .filter(f"training_rows >= {min_rows}")
    )
    slopes = (
        f"IF({DETERMINANT} > {_SINGULARITY_THRESHOLD}, IF(cost_sd IS NULL, 0, {slope}), NULL) AS {name}"
        for name, slope in zip(_SLOPES, solve_covariance(list(covariances)))
    )
    return group_stats.selectExpr("*", *slopes).selectExpr(
        group_column,
        "training_rows",
        f"cost_mean - {dot(list(_SLOPES), ['mean0', 'mean1', 'mean2'])} AS intercept",
        *_SLOPES,
        f"{dot(list(_SLOPES), list(covariances))} / cost_sd / cost_sd AS r_squared",
    )
