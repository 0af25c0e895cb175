"""Tests that incremental loads and merges produce the same tables regardless of batching, reruns or failures."""

import pytest

from millwright.operators.cleaning import to_silver
from millwright.operators.summaries import equipment_summary
from millwright.plans.corrections import CorrectedReadings
from millwright.plans.daily_silver import DailyLoader, replace_daily_silver
from millwright.plans.deliveries import DeliveryLoader
from millwright.plans.gold import IncrementalGold, WarehouseCopy
from millwright.queries import loading_sql
from millwright.sources import day_table, landing
from millwright.sources.archive import parse_lines
from millwright.sources.keyed_table import KeyedTable
from millwright.streaming.replay import split_into_batches
from tests.comparison import assert_same_rows, get_data_file_mtimes, run_duckdb
from tests.plant import hours_after_start, make_dataframe, make_reading
from tests.stops import Stopped, inject_failure


def test_delivery_load_handles_failures_and_out_of_order_files(
    spark, odd_dir, tmp_path
):
    deliveries = landing.deliveries(spark, odd_dir)
    lines = landing.read_csv_lines(spark, odd_dir)
    loader = DeliveryLoader(spark, str(tmp_path))
    loader.load(deliveries.filter("file_id IN (2, 4)"), lines)
    # Delivery 6 is written to Silver but not committed to the ledger, and is superseded before the next run.
    with pytest.raises(Stopped), inject_failure(KeyedTable, "commit"):
        loader.load(deliveries.filter("file_id IN (2, 4, 5, 6)"), lines)
    loader = DeliveryLoader(spark, str(tmp_path))
    loader.load(deliveries, lines)

    assert_same_rows(
        loader.contents(), run_duckdb(odd_dir, loading_sql.INCREMENTAL_FILE_LOAD)
    )
    expected = to_silver(
        parse_lines(lines.filter("file_id IN (1, 4, 5, 7, 8, 10)"), "file_id")
    )
    assert_same_rows(loader.silver.read().select(expected.columns), expected)

    mtimes_before = get_data_file_mtimes(tmp_path)
    loader.load(deliveries, lines)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_daily_silver_is_partitioned_by_day_and_keeps_all_columns(spark, tmp_path):
    replace_daily_silver(make_dataframe(spark, [make_reading(100)]), str(tmp_path))
    rows = [
        make_reading(0),
        make_reading(23.9),
        make_reading(24),
        make_reading(reading_time=None),
    ]
    stored = replace_daily_silver(make_dataframe(spark, rows), str(tmp_path))
    assert sorted(file.parent.name for file in get_data_file_mtimes(tmp_path)) == [
        "reading_day=2025-02-03",
        "reading_day=2025-02-04",
        "reading_day=__HIVE_DEFAULT_PARTITION__",
    ]
    assert len(stored.drop("reading_day").columns) == 30


def test_late_data_is_appended_once_without_rewriting_files(spark, tmp_path):
    initial_rows = [make_reading(0), make_reading(24, fault_detected=1)]
    late_rows = [
        make_reading(25, fault_detected=1),
        make_reading(48, fault_detected=None),
        make_reading(reading_time=None),
    ]
    loader = DailyLoader(spark, str(tmp_path / "loaded"))
    loader.load(1, make_dataframe(spark, initial_rows))
    mtimes_before = get_data_file_mtimes(loader.silver.path)
    with pytest.raises(Stopped), inject_failure(KeyedTable, "commit"):
        loader.load(2, make_dataframe(spark, late_rows))
    loader.load(2, make_dataframe(spark, late_rows))
    loader.load(2, make_dataframe(spark, late_rows))

    assert mtimes_before.items() <= get_data_file_mtimes(loader.silver.path).items()
    full_load = replace_daily_silver(
        make_dataframe(spark, initial_rows + late_rows), str(tmp_path / "at_once")
    )
    assert_same_rows(loader.silver.read(), full_load)
    assert_same_rows(
        loader.restatements(2),
        [
            (hours_after_start(0).date(), "untouched", 1, 0, 0, 0),
            (hours_after_start(24).date(), "restated", 1, 1, 1, 2),
            (hours_after_start(48).date(), "new", 0, 1, None, None),
            (None, "new", 0, 1, None, 0),
        ],
    )


def test_merge_handles_out_of_order_corrections_replays_and_failures(
    spark, odd_dir, tmp_path
):
    older, newer = split_into_batches(
        landing.read_corrections(spark, odd_dir), "changed_at", 2
    )
    target = CorrectedReadings(spark, str(tmp_path))
    target.store(landing.readings(spark, odd_dir))
    with pytest.raises(Stopped), inject_failure(day_table, "mark_committed"):
        target.merge(newer)
    for corrections in (newer, older, older):
        CorrectedReadings(spark, str(tmp_path)).merge(corrections)
    assert_same_rows(target.read(), run_duckdb(odd_dir, loading_sql.CORRECTIONS_MERGE))


def test_incremental_merges_with_new_readings_match_full_merge(
    spark, odd_dir, tmp_path
):
    readings = landing.readings(spark, odd_dir)
    corrections = landing.read_corrections(spark, odd_dir)
    target = CorrectedReadings(spark, str(tmp_path))
    # Simulate a backfill: the second batch includes rows with earlier arrival times than the first.
    target.merge(
        corrections.filter("change_id % 2 = 0"), readings.filter("voltage_v % 2 = 0")
    )
    with pytest.raises(Stopped), inject_failure(
        day_table, "mark_committed", after=True
    ):
        target.merge(corrections, readings)
    target.merge(corrections, readings)
    assert_same_rows(target.read(), run_duckdb(odd_dir, loading_sql.CORRECTIONS_MERGE))

    mtimes_before = get_data_file_mtimes(target.table.path)
    target.merge(
        corrections,
        readings.unionByName(
            make_dataframe(spark, [make_reading(sensor_id="one more")])
        ),
    )
    assert [
        file.parent.name
        for file in get_data_file_mtimes(target.table.path).keys() - mtimes_before
    ] == ["reading_day=2025-02-03"]


def test_incremental_gold_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    readings = landing.readings(spark, odd_dir)
    batches = split_into_batches(readings, "arrived_at", 3)
    for run_id in (0, 0, 1, 0, 2, 1, 2):
        IncrementalGold(spark, str(tmp_path)).update(run_id, batches[run_id])
    assert_same_rows(
        IncrementalGold(spark, str(tmp_path)).read(), equipment_summary(readings)
    )


def test_warehouse_sync_applies_only_changes_and_matches_source(spark, tmp_path):
    def make_summary(faults_by_equipment):
        rows = [
            make_reading(equipment_id=name, fault_detected=fault)
            for name, fault in faults_by_equipment.items()
        ]
        return equipment_summary(make_dataframe(spark, rows))

    warehouse = WarehouseCopy(spark, str(tmp_path))
    warehouse.sync(make_summary({"same": None, None: 0, "gone": 0}))
    updated_summary = make_summary({"same": None, None: 1, "new": 0})
    changes = warehouse.sync(updated_summary).select("action", "equipment_id")
    assert_same_rows(changes, [("update", None), ("delete", "gone"), ("insert", "new")])
    assert_same_rows(warehouse.read(), updated_summary)
    assert warehouse.sync(updated_summary).isEmpty()
