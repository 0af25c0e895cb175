"""Next-day fault probability forecasts for each piece of equipment."""

from datetime import date

from pyspark.sql import DataFrame

from millwright.models.condition import CONDITION_FEATURES, daily_condition
from millwright.models.logistic import fit_classifier
from millwright.models.signals import Signals
from millwright.operators.reliability import day_range_window
from millwright.sources.workspace import checkpoint_rows


def next_day_forecast(
    readings: DataFrame, start_date: date, signals: Signals = Signals()
) -> DataFrame:
    """Predict a ``score`` per equipment and day from ``start_date`` onwards, training only on earlier days.

    ``fault_next_day`` is the observed outcome, or null if the next day has no readings yet.
    """
    label_expr = f"max(fault_today) {day_range_window(1, 1)} AS fault_next_day"
    daily = checkpoint_rows(
        daily_condition(readings, signals).selectExpr("*", label_expr)
    )
    train_df = daily.filter(
        f"fault_next_day IS NOT NULL AND reading_day + 1 < DATE '{start_date}'"
    )
    model = fit_classifier(train_df, CONDITION_FEATURES, "fault_next_day")
    return daily.filter(f"reading_day >= DATE '{start_date}'").selectExpr(
        "equipment_id",
        "reading_day",
        "fault_today",
        "fault_next_day",
        f"{model.probability(1)} AS score",
    )
