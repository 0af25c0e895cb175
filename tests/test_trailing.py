"""Tests for trailing-window aggregates over long histories of synthetic readings."""

import random

import pytest

from millwright.functions.clock import WEEK
from millwright.operators import reliability, skew, timeline, vibration
from millwright.operators.trailing import (
    SpreadSummary,
    aggregate_by_timestamp,
    trailing,
)
from millwright.queries import reliability_sql
from millwright.sources import landing
from tests.comparison import assert_same_rows, run_duckdb
from tests.plant import INF, NAN, make_dataframe, make_reading, write_landing_tables


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write 20 weeks of dense, sparse and weekly readings, including duplicates, nulls and non-finite values."""
    rng = random.Random(11)
    hours_by_equipment = {
        "dense": range(0, 3360, 2),
        "sparse": rng.sample(range(3360), 400),
        "weekly": range(0, 3360, 168),
    }
    hours_by_equipment["before 1970"] = [
        hour - 484_000 for hour in hours_by_equipment["sparse"]
    ]
    rows = [
        make_reading(
            hour,
            equipment_id=equipment_id,
            sensor_id=rng.choice(["SN-1", None]),
            vibration_ms2=(
                rng.choice([None, NAN, INF])
                if rng.random() < 0.03
                else rng.lognormvariate(0, 1)
            ),
            fault_detected=int(rng.random() < 0.2),
            predictive_maintenance_trigger=int(rng.random() < 0.7),
        )
        for equipment_id, hours in hours_by_equipment.items()
        for hour in hours
        for _ in range(12 if equipment_id == "weekly" else rng.choice([1, 1, 2]))
    ]
    rows += [
        *rows[::7],
        make_reading(equipment_id=None),
        make_reading(reading_time=None),
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("history"), sensor_readings=rows
    )


def compute_trailing_weekly_levels(spark, rows):
    vibration_summary = SpreadSummary("vibration_ms2")
    return trailing(
        aggregate_by_timestamp(
            make_dataframe(spark, rows), "equipment_id", vibration_summary
        ),
        "equipment_id",
        vibration_summary,
        WEEK,
    )


def test_unskewed_keys_need_one_shuffle_and_no_join(spark, capsys):
    compute_trailing_weekly_levels(
        spark, [make_reading(hour) for hour in range(50)]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_hot_key_is_split_across_partitions_based_on_table_size(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", 5000)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    partition_sizes = (
        compute_trailing_weekly_levels(
            spark, [make_reading(hour) for hour in range(1000)]
        )
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (len(partition_sizes), sum(partition_sizes)) == (20, 1000)
    assert max(partition_sizes) < 200


@pytest.mark.parametrize(
    "operator, statement",
    [
        (vibration.rolling_alerts, reliability_sql.ROLLING_VIBRATION_ALERTS),
        (reliability.trigger_lead_time, reliability_sql.TRIGGER_LEAD_TIME),
    ],
    ids=["spread", "count"],
)
@pytest.mark.parametrize(
    "slice_moments, named_keys",
    [(10**6, 9), (30_000, 9), (30_000, 0)],
    ids=["all quiet", "one busy", "all busy"],
)
def test_trailing_windows_span_block_boundaries(
    spark, monkeypatch, history_dir, operator, statement, slice_moments, named_keys
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", slice_moments)
    monkeypatch.setattr(timeline, "MAX_NAMED_KEYS", named_keys)
    expected = run_duckdb(history_dir, statement)
    assert len(set(expected["equipment_id"].to_pylist())) == 4
    assert_same_rows(operator(landing.readings(spark, history_dir)), expected)
