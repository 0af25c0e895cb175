"""Tests for evaluating, persisting and reusing trained classifiers."""

import random

import pytest

from millwright.models import evaluation
from millwright.models.logistic import Classifier
from millwright.plans import training
from millwright.plans.training import ModelRegistry, TrainedModels
from millwright.queries import predictions
from millwright.record import READINGS_SCHEMA
from tests.comparison import assert_same_rows
from tests.plant import make_dataframe, append_readings_file, make_reading
from tests.stops import Stopped, inject_failure

SCORED_SCHEMA = "label int, score double"


@pytest.fixture(scope="module")
def cases():
    """Return (label, score) pairs. Scores are multiples of 1/16, so many tie and some equal a threshold."""
    rng = random.Random(4)
    return [
        (int(rng.random() < score), score)
        for score in (rng.randint(0, 16) / 16 for _ in range(300))
    ]


def test_roc_auc_matches_pairwise_comparison(spark, settings, cases):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    concordances = [
        (score_a > score_b) + (score_a == score_b) / 2
        for label_a, score_a in cases
        if label_a
        for label_b, score_b in cases
        if not label_b
    ]
    assert evaluation.area_under_roc(
        make_dataframe(spark, cases, SCORED_SCHEMA)
    ) == pytest.approx(sum(concordances) / len(concordances))


@pytest.mark.parametrize("rows", [[], [(1, 0.5)]])
def test_roc_auc_is_none_without_both_classes(spark, rows):
    assert evaluation.area_under_roc(make_dataframe(spark, rows, SCORED_SCHEMA)) is None


def test_threshold_table_matches_reference_implementation(spark, cases):
    positives = sum(label for label, _ in cases)
    expected = []
    for threshold in (0.0, 0.25, 0.5, 0.75):
        labels, scores = zip(*(case for case in cases if case[1] >= threshold))
        predicted_positives = len(labels)
        true_positives = sum(labels)
        rates = (
            true_positives / predicted_positives,
            true_positives / positives,
            (predicted_positives - true_positives) / (len(cases) - positives),
        )
        expected.append(
            (threshold, predicted_positives, true_positives, sum(scores), *rates)
        )
    assert_same_rows(
        evaluation.threshold_table(
            make_dataframe(spark, cases, SCORED_SCHEMA), steps=4
        ),
        expected,
    )


def test_macro_recall_weights_classes_equally(spark):
    rows = [*3 * [("None", "None")], ("None", "Overload"), ("Overload", None)]
    predictions_df = make_dataframe(
        spark, rows, "failure_type string, predicted_type string"
    )
    assert evaluation.macro_recall(predictions_df) == 0.375
    expected = [
        ("None", "None", 3, 0.75),
        ("None", "Overload", 1, 0.25),
        ("Overload", None, 1, 1.0),
    ]
    assert_same_rows(evaluation.confusion_matrix(predictions_df), expected)


def test_higher_thresholds_trade_recall_for_precision_on_holdout(spark, sample_dir):
    metrics = (
        predictions.trigger_model_thresholds(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("threshold")
    )
    assert metrics.sort_index().recall.is_monotonic_decreasing
    assert metrics.recall[0] == metrics.false_alarm_rate[0] == 1
    assert metrics.precision[0.5] > 2 * metrics.precision[0]


def test_each_failure_type_has_high_recall_on_holdout(spark, sample_dir):
    dominant_predictions_df = predictions.failure_type_confusion(
        spark, sample_dir
    ).where("share > 0.85")
    expected = [
        (failure_type, failure_type)
        for failure_type in ("None", "Overload", "Overheating")
    ]
    assert_same_rows(
        dominant_predictions_df.select("failure_type", "predicted_type"), expected
    )


def test_training_rejects_models_no_better_than_chance(spark):
    holdout_rows = [
        make_reading(),
        make_reading(failure_type="Overload", predictive_maintenance_trigger=1),
    ]
    with pytest.raises(ValueError, match="guessing"):
        training.train(make_dataframe(spark, []), make_dataframe(spark, holdout_rows))


def make_temperature_threshold_models(threshold_c):
    return TrainedModels(
        Classifier(("0D", "0D")),
        Classifier(("0", "-1", f"temperature_c - {threshold_c}")),
        0.8,
        0.7,
    )


def test_registry_loads_latest_committed_version_by_default(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert [
        registry.save(make_temperature_threshold_models(threshold_c))
        for threshold_c in (70, 80)
    ] == [1, 2]
    with pytest.raises(Stopped), inject_failure(training, "mark_committed"):
        registry.save(make_temperature_threshold_models(90))
    assert (registry.load(), registry.load(1)) == (
        make_temperature_threshold_models(80),
        make_temperature_threshold_models(70),
    )
    with pytest.raises(FileNotFoundError):
        registry.load(3)


def test_models_score_streaming_dataframe(spark, tmp_path):
    append_readings_file(
        tmp_path / "feed",
        [make_reading(temperature_c=40), make_reading(temperature_c=90)],
    )
    scored_df = make_temperature_threshold_models(70).score(
        spark.readStream.schema(READINGS_SCHEMA).parquet(str(tmp_path / "feed"))
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "scored")).awaitTermination()
    result_df = spark.read.parquet(str(tmp_path / "scored")).select(
        "temperature_c", "score", "predicted_type"
    )
    assert_same_rows(result_df, [(40, 0.5, "None"), (90, 0.5, "Overheating")])
