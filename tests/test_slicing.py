"""Tests that partitioning time ranges, values and graphs for parallelism does not change results."""

import random
from datetime import timedelta

import numpy as np
import pytest

from millwright.functions.clock import DAY, HOUR, MINUTE
from millwright.operators import (
    floor,
    reliability,
    sensors,
    skew,
    statistics,
    timeline,
    vibration,
)
from millwright.operators.graph import connected_components
from millwright.queries import profiling_sql, reliability_sql
from millwright.sources import landing
from tests.comparison import assert_same_rows, run_duckdb, collect_rows
from tests.plant import hours_after_start, make_dataframe, make_reading


@pytest.mark.parametrize(
    "operator, statement, width",
    [
        (reliability.fault_episodes, reliability_sql.FAULT_EPISODES, HOUR),
        (reliability.fault_episodes, reliability_sql.FAULT_EPISODES, 1000 * HOUR),
        (reliability.availability, reliability_sql.EQUIPMENT_AVAILABILITY, 7 * HOUR),
        (
            reliability.criticality_history,
            reliability_sql.CRITICALITY_HISTORY,
            7 * HOUR,
        ),
        (reliability.trigger_lead_time, reliability_sql.TRIGGER_LEAD_TIME, 3 * HOUR),
        (reliability.trigger_lead_time, reliability_sql.TRIGGER_LEAD_TIME, 48 * HOUR),
        (vibration.rolling_alerts, reliability_sql.ROLLING_VIBRATION_ALERTS, 4 * HOUR),
        (
            vibration.rolling_alerts,
            reliability_sql.ROLLING_VIBRATION_ALERTS,
            168 * HOUR,
        ),
        (sensors.reporting_gaps, reliability_sql.SENSOR_REPORTING_GAPS, 5 * HOUR),
    ],
    ids=lambda value: (
        "" if isinstance(value, str) else getattr(value, "__name__", str(value))
    ),
)
def test_results_do_not_depend_on_slice_width(
    spark, odd_dir, operator, statement, width
):
    expected = run_duckdb(odd_dir, statement)
    assert expected.num_rows > 10
    assert_same_rows(
        operator(landing.readings(spark, odd_dir), slice_width=width), expected
    )


@pytest.mark.parametrize(
    "operator, statement",
    [
        (reliability.fault_pareto, reliability_sql.FAULT_PARETO),
        (statistics.weekly_drift, profiling_sql.WEEKLY_MEASURE_DRIFT),
    ],
    ids=["pareto", "drift"],
)
def test_running_totals_accumulate_across_range_partitions(
    spark, settings, odd_dir, operator, statement
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", 23)
    assert_same_rows(
        operator(landing.readings(spark, odd_dir)), run_duckdb(odd_dir, statement)
    )


def test_running_totals_are_unchanged_when_single_slice_groups_skip_second_pass(spark):
    rows = [
        ("a", 0, 1, 5),
        ("a", 1, 2, 6),
        ("b", 0, 1, 7),
        ("b", 0, 1, 7),
        ("b", 0, 2, None),
        ("c", 0, 1, None),
    ]
    amounts_df = make_dataframe(
        spark, rows, "name string, slice int, place int, amount int"
    )
    assert_same_rows(
        skew.with_running_totals(
            amounts_df, ["name"], ["place"], divided="name = 'a'", paid="amount"
        ),
        skew.with_running_totals(amounts_df, ["name"], ["place"], paid="amount"),
    )


@pytest.mark.parametrize(
    "hours_apart, limits, expected",
    [
        (3, {}, DAY),
        (0, {}, DAY),
        (0.1, {}, HOUR),
        (0.0001, {}, MINUTE),
        (0.0001, {"narrowest": HOUR}, HOUR),
        (0.015, {"widest": 90 * MINUTE}, 10 * MINUTE),
    ],
    ids=["sparse", "copies", "busy day", "burst", "bounded", "uneven"],
)
def test_slice_width_shrinks_until_hottest_key_fits(
    spark, monkeypatch, hours_apart, limits, expected
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", 30)
    rows = [make_reading(i * hours_apart) for i in range(200)]
    rows += [make_reading(i / 1000, equipment_id=None) for i in range(200)]
    assert (
        timeline.plan_time_slices(
            make_dataframe(spark, rows), "equipment_id", **limits
        ).width
        == expected
    )


@pytest.mark.parametrize("named_keys, quiet_slices", [(1, 1), (0, 3)])
def test_low_volume_keys_keep_wide_slices_unless_hot_key_limit_is_exceeded(
    spark, monkeypatch, named_keys, quiet_slices
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", 30)
    monkeypatch.setattr(timeline, "MAX_NAMED_KEYS", named_keys)
    rows = [make_reading(i / 10, equipment_id="busy") for i in range(200)]
    readings_df = make_dataframe(
        spark, rows + [make_reading(hours, equipment_id="quiet") for hours in (1, 2, 3)]
    )
    sliced_df = timeline.plan_time_slices(readings_df, "equipment_id").assign(
        readings_df
    )
    slice_counts_df = (
        sliced_df.select("equipment_id", "slice")
        .distinct()
        .groupBy("equipment_id")
        .count()
    )
    assert_same_rows(slice_counts_df, [("busy", 20), ("quiet", quiet_slices)])


@pytest.mark.parametrize(
    "operator, statement",
    [
        (reliability.criticality_history, reliability_sql.CRITICALITY_HISTORY),
        (sensors.reporting_gaps, reliability_sql.SENSOR_REPORTING_GAPS),
        (vibration.rolling_alerts, reliability_sql.ROLLING_VIBRATION_ALERTS),
        (reliability.trigger_lead_time, reliability_sql.TRIGGER_LEAD_TIME),
    ],
    ids=["runs", "intervals", "trailing spread", "trailing count"],
)
def test_results_are_unchanged_when_oversized_slices_are_split(
    spark, monkeypatch, odd_dir, operator, statement
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", 1)
    assert_same_rows(
        operator(landing.readings(spark, odd_dir)), run_duckdb(odd_dir, statement)
    )


@pytest.mark.parametrize(
    "operator, source, statement",
    [
        (sensors.stuck_sensors, landing.both_feeds, reliability_sql.STUCK_SENSORS),
        (reliability.fault_episodes, landing.readings, reliability_sql.FAULT_EPISODES),
    ],
    ids=["stuck sensors", "episodes"],
)
def test_run_detection_scales_partitions_with_row_count(
    spark, monkeypatch, odd_dir, operator, source, statement
):
    readings_df = source(spark, odd_dir)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", readings_df.count() // 20)
    runs_df = operator(readings_df)
    assert runs_df.rdd.getNumPartitions() >= 20
    assert_same_rows(runs_df, run_duckdb(odd_dir, statement))


def test_lookback_must_be_multiple_of_slice_width(spark):
    with pytest.raises(ValueError, match="whole number of slices"):
        reliability.trigger_lead_time(make_dataframe(spark, []), look_back=30 * HOUR)


def test_trigger_lookback_includes_48_hour_boundary_and_excludes_fault_onset(spark):
    epsilon = timedelta(microseconds=1)
    timestamps = [
        hours_after_start(2) - epsilon,
        hours_after_start(2),
        hours_after_start(2),
        hours_after_start(50) - epsilon,
        hours_after_start(50),
    ]
    rows = [
        make_reading(reading_time=timestamp, predictive_maintenance_trigger=1)
        for timestamp in timestamps
    ]
    rows.append(make_reading(50, fault_detected=1))
    assert collect_rows(reliability.trigger_lead_time(make_dataframe(spark, rows))) == [
        ("EQ-1", hours_after_start(50), 2, hours_after_start(2), 48.0)
    ]


def test_alert_baselines_keep_precision_with_large_offset_and_earlier_spike(spark):
    baseline_values = [1e9 + i % 3 for i in range(20)]
    rows = [
        make_reading(-100, vibration_ms2=1e15),
        *(
            make_reading(5 * n, vibration_ms2=value)
            for n, value in enumerate(baseline_values)
        ),
    ]
    (alert,) = vibration.rolling_alerts(
        make_dataframe(spark, [*rows, make_reading(100, vibration_ms2=1e9 + 4)])
    ).collect()
    assert (alert.baseline_rows, alert.baseline_stddev) == (
        20,
        pytest.approx(np.std(baseline_values, ddof=1), rel=1e-6),
    )


def test_constant_vibration_produces_no_alerts(spark):
    rows = [make_reading(3 * i, vibration_ms2=0.1) for i in range(60) for _ in range(3)]
    assert vibration.rolling_alerts(make_dataframe(spark, rows)).isEmpty()


@pytest.mark.parametrize("levels_per_chunk", [7, 1000])
def test_baselines_match_reference_sigma_clipping(spark, levels_per_chunk):
    rng = random.Random(3)
    values_by_equipment = {
        "tailed": [rng.gauss(1, 0.1) for _ in range(80)] + [-50.0, 3.0, 3.0, 1e12],
        "constant": 30 * [0.1],
        "one spike": 30 * [0.1] + [9.0],
        "single": [2.5],
    }
    expected = []
    for name, values in values_by_equipment.items():
        inliers = np.array(values)
        while (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
            inliers = inliers[~is_outlier]
        expected.append(
            (
                name,
                len(inliers),
                len(values) - len(inliers),
                float(inliers.mean()),
                float(inliers.std()),
            )
        )
    rows = [
        make_reading(equipment_id=name, vibration_ms2=value)
        for name, values in values_by_equipment.items()
        for value in values
    ]
    assert_same_rows(
        vibration.compute_baselines(
            make_dataframe(spark, rows), levels_per_chunk=levels_per_chunk
        ),
        expected,
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(5)
    star_edges = [(1000, leaf) for leaf in range(1000, 1050)]
    edges = star_edges + [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))
    actual = {}
    for node, component in connected_components(
        make_dataframe(spark, edges, "a bigint, b bigint")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_connected_components_plan_size_estimate_stays_bounded_over_many_iterations(
    spark,
):
    labels_df = connected_components(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**200
    )
    assert labels_df.groupBy("component").count().select("count").collect() == [(5001,)]


def test_chain_of_adjacent_fault_positions_forms_one_hotspot(spark):
    chain_rows = [
        make_reading(x=6 * step - 900, y=8 * step, fault_detected=1)
        for step in range(300)
    ]
    isolated_rows = [make_reading(x=-906, y=-8, z=1, fault_detected=1)]
    positions_df = floor.fault_hotspots(
        make_dataframe(spark, chain_rows + isolated_rows)
    )
    hotspots_df = positions_df.groupBy("hotspot_x", "hotspot_y", "hotspot_size").count()
    assert_same_rows(hotspots_df, [(-900, 0, 300, 300), (-906, -8, 1, 1)])
