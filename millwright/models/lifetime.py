"""Remaining useful life: predict time to the next fault with a Weibull accelerated failure time (AFT) model.

Each equipment-day that ends without an active fault is one training example: the condition features
for that day and the hours until the next faulty reading. If no later fault exists, the example is
right-censored at the equipment's last reading, so long-lived equipment still contributes to the fit.
"""

from dataclasses import dataclass
from math import log

from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import HOUR, WEEK, hours_between
from millwright.functions.sql import aliased_columns
from millwright.models.condition import CONDITION_FEATURES, daily_condition
from millwright.models.linear import (
    constant,
    feature_means,
    feature_vector,
    impute_with_means,
    linear_predictor_expr,
)
from millwright.models.signals import Signals
from millwright.sources.workspace import checkpoint_rows

# Two lifetimes, as multiples of the mean, whose best Weibull fit is exactly a constant failure rate with that mean.
_PRIOR_LIFETIMES = (0.166443, 1.833557)


@dataclass(frozen=True)
class SurvivalModel:
    """A Weibull distribution of hours to failure.

    ``log_scale`` is a SQL expression over the condition features, and ``failures`` is the number of
    distinct failures in the training data.
    """

    log_scale: str
    shape: float
    failures: int

    def quantile(self, probability: float) -> str:
        """Return a SQL expression for the given quantile of hours to failure."""
        return f"exp({self.log_scale} + {constant(log(-log(1 - probability)) / self.shape)})"

    def chance_within(self, hours: float) -> str:
        """Return a SQL expression for the probability of failure within ``hours``."""
        return f"-expm1(-exp(({constant(log(hours))} - {self.log_scale}) * {constant(self.shape)}))"


def build_survival_data(readings: DataFrame, signals: Signals = Signals()) -> DataFrame:
    """Extend ``daily_condition`` with the time to fault or censoring (``hours``) and an event flag (``failed``)."""
    later_days_window = "OVER (PARTITION BY equipment_id ORDER BY reading_day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        daily_condition(readings, signals)
        .selectExpr(
            "*",
            f"min(first_fault_at) {later_days_window} AS next_fault_at",
            f"max(last_reading_at) {later_days_window} AS seen_until",
        )
        .selectExpr(
            "*",
            "last_fault_at <=> last_reading_at AS in_fault",
            "next_fault_at IS NOT NULL AS failed",
            f"{hours_between('last_reading_at', 'coalesce(next_fault_at, seen_until)')} AS hours",
        )
    )


def fit_survival_model(survival_df: DataFrame) -> SurvivalModel:
    """Fit a model to the output of ``build_survival_data``, using the same method for any data size.

    If the data contains no failures, every estimate is null.
    """
    examples = survival_df.filter("NOT in_fault AND hours > 0")
    stddev_exprs = (f"coalesce(stddev_pop({name}), 0)" for name in CONDITION_FEATURES)
    failure_count, mean_lifetime, *stddevs = examples.selectExpr(
        "count(DISTINCT equipment_id, next_fault_at)",
        "try_divide(sum(hours), count_if(failed))",
        *stddev_exprs,
    ).collect()[0]
    if not failure_count:
        return SurvivalModel("double(NULL)", shape=1, failures=0)

    # Scale labels by the mean lifetime so that the optimiser starts from the constant-rate model.
    means = feature_means(examples, CONDITION_FEATURES)
    observed_df = examples.select(
        *means,
        *aliased_columns(label=f"hours / {mean_lifetime!r}D", censor="double(failed)"),
    )
    training_df = observed_df.union(
        _prior_examples(survival_df.sparkSession, list(means.values()), stddevs)
    )
    model = AFTSurvivalRegression(tol=1e-5).fit(
        training_df.select(feature_vector(means), "label", "censor")
    )
    log_scale = linear_predictor_expr(
        model.intercept + log(mean_lifetime),
        model.coefficients.toArray(),
        impute_with_means(CONDITION_FEATURES, means),
    )
    return SurvivalModel(log_scale, 1 / model.scale, failure_count)


def _prior_examples(
    spark: SparkSession, means: list[float], stddevs: list[float]
) -> DataFrame:
    """Build pseudo-observations for a data augmentation prior (Greenland, 2007).

    The prior assumes that shifting any feature by one standard deviation has no effect on lifetime.
    It regularises the fit when failures are few, and its influence shrinks as real failures accumulate.
    """
    rows = (
        [
            *means[:index],
            means[index] + sign * max(stddev, 1e-3),
            *means[index + 1 :],
            lifetime,
            1,
        ]
        for index, stddev in enumerate(stddevs)
        for sign in (-1, 1)
        for lifetime in _PRIOR_LIFETIMES
    )
    return spark.sql(
        "VALUES " + ", ".join(f"({', '.join(map(constant, row))})" for row in rows)
    ).coalesce(1)


def predict_remaining_life(
    readings: DataFrame, coverage: float = 0.8, signals: Signals = Signals()
) -> DataFrame:
    """Predict the median hours to the next fault per equipment, measured from its last reading (``as_of``).

    ``low_hours`` and ``high_hours`` bound a prediction interval with the given ``coverage``. Equipment
    whose last reading is faulty (``in_fault``) has zero remaining life. ``failures_seen`` is the number
    of fleet-wide failures used in the fit: when it is small, estimates stay near the fleet's mean lifetime.
    """
    survival_df = checkpoint_rows(build_survival_data(readings, signals))
    model = fit_survival_model(survival_df)
    quantile_levels = {
        "remaining_hours": 0.5,
        "low_hours": (1 - coverage) / 2,
        "high_hours": (1 + coverage) / 2,
    }
    return survival_df.filter("seen_until IS NULL").selectExpr(
        "equipment_id",
        "last_reading_at AS as_of",
        "in_fault",
        f"{model.failures}L AS failures_seen",
        *(
            f"IF(in_fault, 0, {model.quantile(level)}) AS {name}"
            for name, level in quantile_levels.items()
        ),
        f"IF(in_fault, 1, {model.chance_within(WEEK / HOUR)}) AS failure_chance_7d",
    )
