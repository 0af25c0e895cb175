"""Tests that evaluate models on holdout data or against NumPy reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwright.models import anomaly, clusters, cost, diagnosis, forecast, lifetime
from millwright.models.signals import Signals
from millwright.queries import predictions
from millwright.queries.common import CUTOFF, split_at_cutoff
from millwright.sources import landing
from tests.comparison import assert_same_rows, run_duckdb, collect_rows
from tests.plant import INF, NAN, make_dataframe, make_reading

MODEL_QUERY_NAMES = [
    "trigger_model",
    "failure_type_model",
    "next_day_fault_forecast",
    "equipment_clusters",
    "remaining_useful_life",
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def query_holdout_rows(data_dir, label_column, label_values):
    return run_duckdb(
        data_dir,
        f"""SELECT sensor_id, equipment_id, reading_time, {label_column} FROM sensor_readings
            WHERE reading_time >= '{CUTOFF}' AND {label_column} IN {label_values}""",
    )


def test_trigger_model_separates_classes_on_holdout(spark, sample_dir):
    scored = predictions.trigger_model(spark, sample_dir)
    assert_same_rows(
        scored.drop("score"),
        collect_rows(
            query_holdout_rows(sample_dir, "predictive_maintenance_trigger", (0, 1))
        ),
    )
    scored = to_pandas(scored)
    assert scored.score.between(0, 1).all()
    assert compute_roc_auc(scored.label, scored.score) > 0.85
    assert scored.score.mean() == pytest.approx(scored.label.mean(), abs=0.03)


def test_failure_type_model_has_high_per_class_recall_on_holdout(spark, sample_dir):
    predicted = predictions.failure_type_model(spark, sample_dir)
    assert_same_rows(
        predicted.drop("predicted_type"),
        query_holdout_rows(sample_dir, "failure_type", diagnosis.FAILURE_TYPES),
    )
    predicted = to_pandas(predicted)
    assert (predicted.predicted_type == predicted.failure_type).groupby(
        predicted.failure_type
    ).mean().min() > 0.85


def test_trigger_model_ignores_target_leakage_columns(spark, odd_dir):
    def fit_and_score(readings):
        model = diagnosis.fit_trigger_model(readings)
        return diagnosis.with_trigger_score(readings, model).select(
            "sensor_id", "score"
        )

    readings = landing.readings(spark, odd_dir)
    masked = readings.withColumns(
        {
            name: F.lit(None)
            for name in ("failure_type", "fault_status", "fault_detected")
        }
    )
    assert_same_rows(fit_and_score(masked), fit_and_score(readings), tolerance=1e-6)


def test_models_use_extreme_values_and_treat_error_codes_as_missing(spark, sample_dir):
    history = landing.readings(spark, sample_dir)
    cases = [{"current_a": amperes} for amperes in (199.0, 201.0, 500.0, 1e300)]
    cases += [
        {"temperature_c": degrees} for degrees in (219, 221, 849, None, -127, 850)
    ]
    readings = make_dataframe(spark, [make_reading(**case) for case in cases])
    scored = diagnosis.with_trigger_score(
        readings, diagnosis.fit_trigger_model(history)
    )
    rows = diagnosis.with_predicted_type(
        scored, diagnosis.fit_failure_type_model(history)
    ).collect()
    assert [row.predicted_type for row in rows] == 4 * ["Overload"] + 3 * [
        "Overheating"
    ] + 3 * ["None"]
    assert min(row.score for row in rows[:4]) > 0.9
    assert rows[7].score < rows[4].score <= rows[5].score <= rows[6].score
    assert rows[7].score == rows[8].score == rows[9].score < 0.2


def test_error_codes_are_configurable(spark):
    readings = make_dataframe(
        spark,
        [
            make_reading(current_a=9999.0),
            make_reading(current_a=-9.0),
            make_reading(current_a=INF),
        ],
    )
    assert collect_rows(
        readings.selectExpr(Signals({"current_a": [9999]}).current)
    ) == [(None,), (9.0,), (None,)]


def test_failure_type_absent_from_training_is_never_predicted(spark):
    train_rows = [
        make_reading(failure_type="None"),
        make_reading(failure_type="Overheating", temperature_c=90),
    ]
    test_rows = [
        make_reading(temperature_c=85),
        make_reading(temperature_c=40),
        make_reading(current_a=NAN, vibration_ms2=INF),
    ]
    model = diagnosis.fit_failure_type_model(make_dataframe(spark, train_rows))
    predicted = diagnosis.with_predicted_type(make_dataframe(spark, test_rows), model)
    assert [row.predicted_type for row in predicted.collect()] == [
        "Overheating",
        "None",
        "None",
    ]


def test_forecast_beats_persistence_baseline_without_lookahead(spark, sample_dir):
    readings = landing.readings(spark, sample_dir)
    scores = forecast.next_day_forecast(readings, CUTOFF)
    labeled = scores.where("fault_next_day IS NOT NULL")
    expected = run_duckdb(
        sample_dir,
        f"""WITH days AS (
                SELECT equipment_id, reading_time::DATE AS reading_day,
                       max((fault_detected IS NOT DISTINCT FROM 1)::INT) AS fault
                FROM sensor_readings GROUP BY 1, 2)
            SELECT a.equipment_id, a.reading_day, a.fault AS fault_today, b.fault AS fault_next_day
            FROM days a JOIN days b ON a.equipment_id = b.equipment_id AND b.reading_day = a.reading_day + 1
            WHERE a.reading_day >= '{CUTOFF}'""",
    )
    assert_same_rows(labeled.drop("score"), expected)
    labeled = to_pandas(labeled)
    baseline_auc = compute_roc_auc(labeled.fault_next_day, labeled.fault_today)
    assert compute_roc_auc(labeled.fault_next_day, labeled.score) > baseline_auc + 0.1

    end_time = CUTOFF + timedelta(days=3)
    truncated_scores = forecast.next_day_forecast(
        split_at_cutoff(readings, "reading_time", end_time)[0], CUTOFF
    )
    columns = ["equipment_id", "reading_day", "score"]
    expected_scores = scores.where(F.col("reading_day") < end_time)
    assert_same_rows(
        truncated_scores.select(columns),
        expected_scores.select(columns),
        tolerance=1e-5,
    )


def test_survival_model_ranking_and_quantile_coverage_on_holdout(spark, sample_dir):
    readings = landing.readings(spark, sample_dir)
    train_end = CUTOFF - timedelta(weeks=1)
    model = lifetime.fit_survival_model(
        lifetime.build_survival_data(
            split_at_cutoff(readings, "reading_time", train_end)[0]
        )
    )
    holdout = lifetime.build_survival_data(readings).where(
        f"reading_day BETWEEN '{train_end}' AND '{CUTOFF}' AND NOT in_fault"
    )
    quantiles = (0.1, 0.5, 0.9)
    scored = to_pandas(
        holdout.where("hours > 0").selectExpr(
            "hours",
            "failed",
            f"{model.chance_within(48)} AS soon",
            *(f"{model.quantile(q)} AS `{q}`" for q in quantiles),
        )
    )
    assert (
        compute_roc_auc((scored.failed & (scored.hours <= 48)).astype(int), scored.soon)
        > 0.7
    )
    for quantile in quantiles:
        # With censoring, the true fraction of failures before the quantile lies between these two bounds.
        within_quantile = scored.hours <= scored[str(quantile)]
        assert (
            (within_quantile & scored.failed).mean() - 0.1
            < quantile
            < within_quantile.mean() + 0.1
        )


def test_remaining_life_has_one_ordered_interval_per_equipment(spark, sample_dir):
    estimates = predictions.remaining_useful_life(spark, sample_dir)
    latest_sql = """SELECT equipment_id, max(reading_time) AS as_of FROM sensor_readings
                WHERE equipment_id IS NOT NULL AND reading_time IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        estimates.select("equipment_id", "as_of"), run_duckdb(sample_dir, latest_sql)
    )
    bounds_ordered = (
        "0 < low_hours AND low_hours < remaining_hours AND remaining_hours < high_hours"
    )
    assert estimates.where(
        f"IF(in_fault, high_hours = 0, {bounds_ordered}) IS NOT TRUE"
    ).isEmpty()


def test_remaining_life_approximates_constant_hazard_with_one_failure_and_is_null_with_none(
    spark,
):
    rows = [make_reading(0), make_reading(100, fault_detected=1), make_reading(130)]
    estimate = lifetime.predict_remaining_life(make_dataframe(spark, rows)).first()
    assert (estimate.failures_seen, estimate.remaining_hours) == (
        1,
        pytest.approx(100 * np.log(2), rel=0.02),
    )
    assert (
        lifetime.predict_remaining_life(make_dataframe(spark, rows[:1]))
        .first()
        .remaining_hours
        is None
    )


def test_remaining_life_decreases_with_temperature_in_small_fleet(spark):
    # Each machine heats up for four days, fails on the fifth, then resets. Each series ends at a different phase.
    rows = [
        make_reading(
            24 * day,
            equipment_id=name,
            temperature_c=40 + 10 * (day % 5),
            fault_detected=int(day % 5 == 4),
        )
        for name, day_count in {"cool": 11, "hot": 14, "warm": 12}.items()
        for day in range(day_count)
    ]
    cool, hot, warm = sorted(
        lifetime.predict_remaining_life(make_dataframe(spark, rows)).collect()
    )
    assert cool.remaining_hours > 1.1 * warm.remaining_hours > 1.2 * hot.remaining_hours
    assert cool.failures_seen == 6


@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, name):
    result = to_pandas(getattr(predictions, name)(spark, odd_dir))
    assert len(result) > 0
    assert result.iloc[:, -1].notna().all()
    assert getattr(predictions, name)(spark, empty_dir).isEmpty()


def test_clusters_are_converged_ordered_and_deterministic(spark, sample_dir):
    readings = landing.readings(spark, sample_dir)
    result = clusters.equipment_clusters(readings)
    assignments = to_pandas(result)
    features = assignments.filter(like="avg_")
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(assignments.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.avg_temperature_c.is_monotonic_increasing
    nearest_cluster = (
        np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2).argmin(axis=1)
        + 1
    )
    assert (nearest_cluster == assignments.cluster_no).mean() >= 0.98
    assert_same_rows(clusters.equipment_clusters(readings.repartition(5)), result)


@pytest.mark.parametrize(
    "temperatures, expected",
    [
        ([40] * 30 + [41, 43, 850], [1] * 30 + [2, 3, 4]),
        ([40, 40, 50], [1, 1, 2]),
        ([40], [1]),
    ],
)
def test_no_empty_clusters_given_enough_distinct_points(spark, temperatures, expected):
    rows = [
        make_reading(equipment_id=f"{i:03}", temperature_c=value)
        for i, value in enumerate(temperatures)
    ]
    assert [
        row[-1]
        for row in sorted(
            collect_rows(clusters.equipment_clusters(make_dataframe(spark, rows)))
        )
    ] == expected


def generate_random_readings(count, **overrides):
    rng = random.Random(count)
    return [
        {
            **make_reading(
                current_a=rng.gauss(9, 2),
                temperature_c=rng.randint(30, 70),
                vibration_ms2=rng.uniform(0.5, 3),
                repair_time_hours=rng.randint(0, 20),
                maintenance_cost_usd=rng.randint(0, 2000),
            ),
            **overrides,
        }
        for _ in range(count)
    ]


def test_cost_model_matches_least_squares_when_solution_is_unique(spark):
    valid_rows = generate_random_readings(40, equipment_criticality=None)
    rows = [
        *valid_rows,
        *generate_random_readings(29, equipment_criticality="too few"),
        *generate_random_readings(
            30, equipment_criticality="flat cost", maintenance_cost_usd=7
        ),
        *generate_random_readings(
            31, equipment_criticality="flat vibration", vibration_ms2=0.1
        ),
        *(
            {
                **row,
                "vibration_ms2": 0.1 * row["temperature_c"]
                - 0.3 * row["repair_time_hours"],
            }
            for row in generate_random_readings(32, equipment_criticality="dependent")
        ),
    ]
    train_pdf = pd.DataFrame(valid_rows).assign(one=1)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        train_pdf[["one", "repair_time_hours", "temperature_c", "vibration_ms2"]],
        train_pdf.maintenance_cost_usd,
    )
    r_squared = 1 - residual_ss / (39 * train_pdf.maintenance_cost_usd.var())
    assert_same_rows(
        cost.fit_cost_model(make_dataframe(spark, rows)),
        [
            (None, 40, *coefficients.tolist(), float(r_squared)),
            ("flat cost", 30, 7.0, 0.0, 0.0, 0.0, None),
            ("flat vibration", 31, *5 * [None]),
            ("dependent", 32, *5 * [None]),
        ],
    )


def test_anomaly_scores_match_mahalanobis_distance_for_valid_profiles(spark):
    valid_rows = generate_random_readings(30, equipment_id="sound")
    train_rows = [
        *valid_rows,
        make_reading(equipment_id="sound", fault_detected=1, current_a=99.0),
        *generate_random_readings(29, equipment_id="young"),
        *generate_random_readings(31, equipment_id="flat", vibration_ms2=0.1),
        *(
            {**row, "current_a": 2 * row["vibration_ms2"]}
            for row in generate_random_readings(32, equipment_id="dependent")
        ),
    ]
    test_rows = [
        make_reading(equipment_id=name)
        for name in ("sound", "young", "flat", "dependent", "unknown")
    ]
    feature_columns = ["current_a", "temperature_c", "vibration_ms2"]
    healthy_pdf = pd.DataFrame(valid_rows)[feature_columns]
    deviation = pd.DataFrame(test_rows)[feature_columns].iloc[0] - healthy_pdf.mean()
    distance = float(np.sqrt(deviation @ np.linalg.solve(healthy_pdf.cov(), deviation)))
    scores = anomaly.anomaly_scores(
        make_dataframe(spark, test_rows),
        anomaly.healthy_profiles(make_dataframe(spark, train_rows)),
    )
    assert_same_rows(
        scores.select("equipment_id", "training_rows", "distance"),
        [
            ("sound", 30, distance),
            ("young", 29, None),
            ("flat", 31, None),
            ("dependent", 32, None),
            ("unknown", 0, None),
        ],
    )
