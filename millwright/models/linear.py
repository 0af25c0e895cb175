"""Helpers to assemble MLlib feature vectors and convert fitted coefficients to SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql import aliased_columns


def constant(value: float) -> str:
    """Format a fitted value as a SQL double literal.

    Rounding to seven significant digits hides floating-point noise from non-deterministic summation order.
    """
    return f"({value:.6e}D)"


def feature_means(
    examples: DataFrame, feature_names: Iterable[str], weight_expr: str = "1"
) -> dict[str, float]:
    """Return the weighted mean of each feature column, or 0 if it has no non-null values."""
    mean_exprs = {
        name: f"sum({weight_expr} * {name}) / sum(IF({name} IS NULL, NULL, {weight_expr}))"
        for name in feature_names
    }
    return {
        name: mean or 0.0
        for name, mean in examples.agg(*aliased_columns(mean_exprs))
        .collect()[0]
        .asDict()
        .items()
    }


def impute_with_means(
    features: Mapping[str, str], means: Mapping[str, float]
) -> list[str]:
    """Return the feature expressions with nulls replaced by the training mean."""
    return [
        f"coalesce(double({expr}), {constant(means[name])})"
        for name, expr in features.items()
    ]


def feature_vector(means: Mapping[str, float]) -> Column:
    """Assemble MLlib's ``features`` vector from the columns named in ``means``, imputing nulls."""
    imputed_exprs = impute_with_means({name: name for name in means}, means)
    return array_to_vector(F.expr(f"array({', '.join(imputed_exprs)})")).alias(
        "features"
    )


def linear_predictor_expr(
    intercept: float, coefficients: Sequence[float], feature_exprs: Sequence[str]
) -> str:
    """Return a SQL expression for the intercept plus the weighted sum of the features."""
    terms = (
        f"{constant(coefficient)} * {expr}"
        for coefficient, expr in zip(coefficients, feature_exprs, strict=True)
    )
    return f"({' + '.join([constant(intercept), *terms])})"
