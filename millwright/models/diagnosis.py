"""Classifiers that predict the maintenance trigger and failure type from a single reading's measurements.

Failure type, fault status and the indicators leak each other's values, so none of them is used as a feature.
"""

from pyspark.sql import DataFrame

from millwright.functions.sql import literal
from millwright.models.logistic import Classifier, fit_classifier
from millwright.models.signals import Signals

FAILURE_TYPES = ("None", "Overload", "Overheating")

_TYPE_LIST = ", ".join(map(literal, FAILURE_TYPES))
HAS_TRIGGER_LABEL = "predictive_maintenance_trigger IN (0, 1)"
HAS_FAILURE_LABEL = f"failure_type IN ({_TYPE_LIST})"

# Constrain these features so a reading far beyond the training range never scores as healthier than a moderate one.
_ALARM_SIGNALS = ("rise", "amperes", "vibration")


def _feature_exprs(signals: Signals) -> dict[str, str]:
    """Build features quantised to about each signal's noise level, so any number of readings reduces to a small grid.

    The tanh and log terms allow nonlinear risk between idle and normal load. The linear terms dominate at extremes.
    """
    rise = f"rint({signals.temperature_rise} / 4)"
    amperes = f"rint({signals.current})"
    return {
        "rise": rise,
        "warmth": f"tanh({rise} / 8)",
        "amperes": amperes,
        "log_amperes": f"log1p({amperes})",
        "vibration": f"rint({signals.log_vibration} * 8)",
        "sag": f"rint({signals.voltage_sag_pct})",
    }


def fit_trigger_model(readings: DataFrame, signals: Signals = Signals()) -> Classifier:
    """Fit a maintenance trigger classifier on the readings labelled 0 or 1."""
    labelled = readings.filter(HAS_TRIGGER_LABEL)
    return fit_classifier(
        labelled,
        _feature_exprs(signals),
        "predictive_maintenance_trigger",
        alarming=_ALARM_SIGNALS,
    )


def with_trigger_score(readings: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the predicted trigger probability. It is never null, even if every measurement is missing."""
    return readings.selectExpr("*", f"{model.probability(1)} AS score")


def fit_failure_type_model(
    readings: DataFrame, signals: Signals = Signals()
) -> Classifier:
    """Fit a classifier for the three ``FAILURE_TYPES``, with balanced class weights so rare failures aren't ignored."""
    label = f"int(array_position(array({_TYPE_LIST}), failure_type)) - 1"
    labelled = readings.filter(HAS_FAILURE_LABEL)
    return fit_classifier(
        labelled,
        _feature_exprs(signals),
        label,
        len(FAILURE_TYPES),
        balanced=True,
        alarming=_ALARM_SIGNALS,
    )


def with_predicted_type(readings: DataFrame, model: Classifier) -> DataFrame:
    """Add ``predicted_type``. It is never null, even if every measurement is missing."""
    return readings.selectExpr(
        "*", f"array({_TYPE_LIST})[{model.most_likely()}] AS predicted_type"
    )
