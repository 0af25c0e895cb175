"""Model queries for the fleet. Those with a cutoff train on earlier data and score the rest as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.models import (
    anomaly,
    clusters,
    cost,
    diagnosis,
    evaluation,
    forecast,
    lifetime,
)
from millwright.queries.common import CUTOFF, split_at_cutoff
from millwright.sources import landing


def trigger_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each holdout reading's maintenance trigger probability from measurements only, alongside its label."""
    train_df, holdout_df = split_at_cutoff(
        landing.readings(spark, data_dir), "reading_time", cutoff
    )
    model = diagnosis.fit_trigger_model(train_df)
    scored = diagnosis.with_trigger_score(
        holdout_df.filter(diagnosis.HAS_TRIGGER_LABEL), model
    )
    return scored.selectExpr(
        "sensor_id",
        "equipment_id",
        "reading_time",
        "predictive_maintenance_trigger AS label",
        "score",
    )


def trigger_model_thresholds(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return holdout true and false positives at each score, for choosing a decision threshold."""
    return evaluation.threshold_table(trigger_model(spark, data_dir, cutoff))


def failure_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each holdout reading's failure type from its measurements, alongside the actual type."""
    train_df, holdout_df = split_at_cutoff(
        landing.readings(spark, data_dir), "reading_time", cutoff
    )
    model = diagnosis.fit_failure_type_model(train_df)
    predictions = diagnosis.with_predicted_type(
        holdout_df.filter(diagnosis.HAS_FAILURE_LABEL), model
    )
    return predictions.select(
        "sensor_id", "equipment_id", "reading_time", "failure_type", "predicted_type"
    )


def failure_type_confusion(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the failure-type classifier's confusion matrix on the holdout set."""
    return evaluation.confusion_matrix(failure_type_model(spark, data_dir, cutoff))


def next_day_fault_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict next-day fault probability per equipment ID, for holdout days with a known outcome."""
    return forecast.next_day_forecast(landing.readings(spark, data_dir), cutoff).filter(
        "fault_next_day IS NOT NULL"
    )


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score holdout readings against their equipment's healthy baseline for current, temperature and vibration."""
    train_df, holdout_df = split_at_cutoff(
        landing.readings(spark, data_dir), "reading_time", cutoff
    )
    return anomaly.anomaly_scores(holdout_df, anomaly.healthy_profiles(train_df))


def maintenance_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress maintenance cost on repair time, temperature and vibration for each criticality level."""
    return cost.fit_cost_model(landing.readings(spark, data_dir))


def equipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the equipment into four clusters by temperature, vibration and current."""
    return clusters.equipment_clusters(landing.readings(spark, data_dir))


def remaining_useful_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to next fault per equipment ID, with an 80% prediction interval."""
    return lifetime.predict_remaining_life(landing.readings(spark, data_dir))
