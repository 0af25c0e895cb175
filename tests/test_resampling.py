"""Tests for time series resampling on tables that span many partitions."""

import pytest

from millwright.operators import skew, timeline
from millwright.operators.resampling import resample_readings
from millwright.queries import reliability_sql
from millwright.sources import landing
from tests.comparison import assert_same_rows, run_duckdb
from tests.plant import INF, NAN, make_reading, write_landing_tables


def test_time_grid_is_not_shuffled_or_sorted(spark, odd_dir, capsys):
    resample_readings(landing.readings(spark, odd_dir)).explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.rpartition("Generate")
    assert (
        generate_node
        and "Exchange" not in downstream_plan
        and "Sort" not in downstream_plan
    )


def test_resampling_handles_bursts_duplicates_and_long_gaps_across_partitions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rows = [
        make_reading(
            n / 256,
            temperature_c=n if n % 97 == 5 else None,
            vibration_ms2=n / 8,
            current_a=float("nan"),
        )
        for n in range(700)
    ]
    rows += [
        make_reading(5, vibration_ms2=value) for value in (0.0, -0.0, 3.0, *400 * [6.0])
    ]
    data_dir = write_landing_tables(
        tmp_path,
        sensor_readings=[
            *rows,
            make_reading(10_010.5),
            make_reading(7, equipment_id="once"),
        ],
    )
    expected = run_duckdb(data_dir, reliability_sql.EQUIPMENT_HOURLY_SERIES)
    assert expected.num_rows == 10_012
    assert_same_rows(resample_readings(landing.readings(spark, data_dir)), expected)


def test_readings_without_hot_keys_are_shuffled_and_sorted_once(spark, odd_dir, capsys):
    resample_readings(landing.readings(spark, odd_dir)).explain()
    plan = capsys.readouterr().out
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort [")] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("rows_per_task", [100, 10**6], ids=["many tasks", "few tasks"])
@pytest.mark.parametrize(
    "slice_moments, named_keys, shuffles",
    [(10**6, 9, 1), (5000, 9, 2), (5000, 0, 2)],
    ids=["all quiet", "one busy", "all busy"],
)
def test_pruning_hot_key_readings_preserves_series_for_edge_cases(
    spark,
    monkeypatch,
    capsys,
    tmp_path,
    slice_moments,
    named_keys,
    shuffles,
    rows_per_task,
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", slice_moments)
    monkeypatch.setattr(timeline, "MAX_NAMED_KEYS", named_keys)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    rows = [
        make_reading(
            n / 256, temperature_c=n if n % 97 == 5 else None, vibration_ms2=n / 8
        )
        for n in range(700)
    ]
    rows += [
        *400 * [make_reading(5, vibration_ms2=6.0)],
        *200 * [make_reading(equipment_id=None)],
        make_reading(reading_time=None),
    ]
    for equipment_id in ("EQ-1", "quiet", ""):
        rows += [
            make_reading(
                hours, equipment_id=equipment_id, vibration_ms2=value, current_a=None
            )
            for hours in (3.5, 5, 8)
            for value in (0.0, -0.0, hours, hours, 7.0, None, NAN, INF)
        ]
        rows += 2 * [
            make_reading(
                40,
                equipment_id=equipment_id,
                temperature_c=None,
                vibration_ms2=None,
                current_a=None,
            )
        ]
    data_dir = write_landing_tables(tmp_path, sensor_readings=rows)
    resampled_df = resample_readings(landing.readings(spark, data_dir))
    resampled_df.explain()
    assert capsys.readouterr().out.count("Exchange") >= shuffles
    assert_same_rows(
        resampled_df, run_duckdb(data_dir, reliability_sql.EQUIPMENT_HOURLY_SERIES)
    )
