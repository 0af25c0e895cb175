"""Streaming jobs match the batch result regardless of input order and after a mid-batch failure."""

import os
import re
import time

import pytest
from pyspark.errors import StreamingQueryException

from millwright.functions.clock import DAY, HOUR
from millwright.queries import streams_sql
from millwright.sources import landing
from millwright.sources.archive import restore_csv_files
from millwright.sources.day_table import DayTable
from millwright.sources.keyed_table import KeyedTable
from millwright.streaming import alerts, ingest
from millwright.streaming.aggregates import (
    EquipmentState,
    EquipmentSummary,
    HourlyFaults,
)
from millwright.streaming.alerts import FaultIncidents, TriggerFollowUp
from millwright.streaming.ingest import DistinctReadings, SilverIngest
from millwright.streaming.replay import replay_readings
from tests.comparison import assert_same_rows, get_data_file_mtimes, run_duckdb
from tests.plant import (
    HEADER,
    NAN,
    hours_after_start,
    make_csv_line,
    make_dataframe,
    append_readings_file,
    generate_edge_case_tables,
    make_reading,
)
from tests.stops import inject_failure


@pytest.fixture
def frequent_folding(monkeypatch):
    for module in (alerts, ingest):
        monkeypatch.setattr(module, "FOLD_EVERY", 2)


def process_available_files(job, input_dir):
    job.start(job.watch(str(input_dir))).awaitTermination()


def feed(job, input_dir, *batches):
    for rows in batches:
        append_readings_file(input_dir, rows)
        process_available_files(job, input_dir)
    return job.read()


@pytest.mark.parametrize(
    "job_type, last_write, statement",
    [
        (DistinctReadings, (DayTable, "add_load"), streams_sql.STREAM_DEDUP_READINGS),
        (
            EquipmentSummary,
            (KeyedTable, "commit"),
            streams_sql.STREAM_EQUIPMENT_SUMMARY,
        ),
        (EquipmentState, (KeyedTable, "commit"), streams_sql.STREAM_EQUIPMENT_STATE),
        (HourlyFaults, (KeyedTable, "commit"), streams_sql.STREAM_HOURLY_FAULTS),
        (FaultIncidents, (DayTable, "add_load"), streams_sql.STREAM_FAULT_INCIDENTS),
        (TriggerFollowUp, (DayTable, "add_load"), streams_sql.STREAM_TRIGGER_FOLLOWUP),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.usefixtures("frequent_folding")
def test_matches_batch_result_with_out_of_order_input_and_replayed_batch(
    spark, odd_dir, tmp_path, job_type, last_write, statement
):
    rows = generate_edge_case_tables()["sensor_readings"]
    input_dir = tmp_path / "feed"
    job_dir = str(tmp_path / "job")
    feed(job_type(spark, job_dir), input_dir, rows[0::3])
    # Fail after the output is written but before the checkpoint commit, so the restart replays the batch.
    with pytest.raises(StreamingQueryException, match="Stopped"), inject_failure(
        *last_write, after=True
    ):
        feed(job_type(spark, job_dir), input_dir, rows[1::3])
    assert_same_rows(
        feed(job_type(spark, job_dir), input_dir, rows[2::3]),
        run_duckdb(odd_dir, statement),
    )


def test_silver_ingest_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    lines_df = landing.read_csv_lines(spark, odd_dir)
    input_dir = str(tmp_path / "feed")
    job = SilverIngest(spark, str(tmp_path / "job"))
    process_available_files(
        job, restore_csv_files(lines_df.filter("file_id <= 4"), input_dir)
    )
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    process_available_files(
        job, restore_csv_files(lines_df.filter("file_id > 4"), input_dir)
    )
    assert_same_rows(job.read(), run_duckdb(odd_dir, streams_sql.STREAM_SILVER_INGEST))


@pytest.mark.parametrize(
    "job_type",
    [
        SilverIngest,
        DistinctReadings,
        EquipmentSummary,
        EquipmentState,
        HourlyFaults,
        FaultIncidents,
        TriggerFollowUp,
    ],
)
def test_file_with_month_old_mtime_is_processed_exactly_once(spark, tmp_path, job_type):
    input_dir = tmp_path / "feed"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    for days_old in (0, 30):
        row = make_reading(
            days_old,
            equipment_id=f"EQ-{days_old}",
            fault_detected=1,
            predictive_maintenance_trigger=1,
        )
        if job_type is SilverIngest:
            file = input_dir / f"{days_old}.csv"
            file.write_text(f"{HEADER}\n{make_csv_line(row)}", encoding="utf-8")
        else:
            file = append_readings_file(input_dir, [row])
        os.utime(file, 2 * (time.time() - days_old * DAY.total_seconds(),))
        process_available_files(job_type(spark, job_dir), input_dir)
    process_available_files(job_type(spark, job_dir), input_dir)
    rows = [row.asDict() for row in job_type(spark, job_dir).read().collect()]
    assert len(rows) == 2
    assert all(
        row.get(count_column, 1) == 1
        for row in rows
        for count_column in ("total_observations", "observations", "fault_rows")
    )


def test_deduplication_drops_only_exact_duplicates_and_scans_only_digest_columns(
    spark, capsys, tmp_path
):
    job = DistinctReadings(spark, str(tmp_path / "job"))
    initial_rows = [
        make_reading(current_a=0.0, power_w=NAN),
        make_reading(sensor_id=None, reading_time=None),
        make_reading(fault_status=None),
    ]
    duplicate_rows = [
        {**initial_rows[0], "current_a": -0.0, "arrived_at": hours_after_start(900)},
        initial_rows[1],
    ]
    distinct_rows = [
        make_reading(fault_status=""),
        make_reading(fault_status="a,1:b", failure_type=None),
        make_reading(fault_status="a", failure_type="b,"),
        make_reading(fault_status=None, reading_time=hours_after_start(1e-9)),
    ]
    result_df = feed(
        job,
        tmp_path / "feed",
        initial_rows + initial_rows,
        duplicate_rows + distinct_rows,
    )
    assert_same_rows(
        result_df,
        make_dataframe(spark, initial_rows + distinct_rows).drop("arrived_at"),
    )
    job.unseen(make_dataframe(spark, initial_rows)).explain("formatted")
    assert re.findall("ReadSchema: (.*)", capsys.readouterr().out) == [
        "struct<digest_high:bigint,digest_low:bigint>"
    ]


def test_state_keeps_entire_latest_reading_despite_late_data(spark, tmp_path):
    latest_reading = make_reading(
        5, arrived_at=hours_after_start(6), sensor_id="b", temperature_c=None
    )
    batches = [
        [
            make_reading(1, fault_detected=1),
            make_reading(5, sensor_id="z"),
            latest_reading,
            make_reading(9, equipment_id=None),
        ],
        [
            make_reading(3, arrived_at=hours_after_start(99), fault_detected=1),
            make_reading(4, fault_detected=2),
            {**latest_reading, "sensor_id": None},
        ],
    ]
    state_df = feed(
        EquipmentState(spark, str(tmp_path / "job")), tmp_path / "feed", *batches
    )
    assert_same_rows(
        state_df,
        [
            (
                "EQ-1",
                hours_after_start(5),
                hours_after_start(6),
                "b",
                "Running",
                "Normal",
                None,
                1.25,
                hours_after_start(3),
            )
        ],
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for i in range(3):
        append_readings_file(tmp_path / "feed", [make_reading(i / 10)])
    job = HourlyFaults(spark, str(tmp_path / "job"))
    job.start(job.watch(str(tmp_path / "feed"), files_per_batch=1)).awaitTermination()
    assert job.table.versions() == [0, 1, 2]
    assert job.read().first().observations == 3


def test_late_readings_are_written_to_side_table_exactly_once(spark, tmp_path):
    job = HourlyFaults(spark, str(tmp_path / "job"))
    rows = [
        make_reading(0, sensor_id="just in time", arrived_at=hours_after_start(2)),
        make_reading(0, sensor_id="late", arrived_at=hours_after_start(2.001)),
        make_reading(sensor_id="no time", reading_time=None),
    ]
    with pytest.raises(StreamingQueryException, match="Stopped"), inject_failure(
        KeyedTable, "commit"
    ):
        feed(job, tmp_path / "feed", rows)
    process_available_files(job, tmp_path / "feed")
    assert_same_rows(job.late_readings().select("sensor_id"), [("late",), ("no time",)])
    assert_same_rows(job.read(), [(hours_after_start(0), "High", 1, 0, 0, 45)])


def test_late_fault_merges_two_incidents(spark, tmp_path):
    def make_faults(*hours):
        return [
            make_reading(hour, fault_detected=1, vibration_ms2=float(hour))
            for hour in hours
        ]

    job = FaultIncidents(spark, str(tmp_path / "job"))
    assert feed(job, tmp_path / "feed", make_faults(1, 13, 19.5)).count() == 3
    merged_df = feed(job, tmp_path / "feed", make_faults(7, 0))
    assert_same_rows(
        merged_df,
        [
            ("EQ-1", hours_after_start(0), hours_after_start(13), 4, 13.0),
            ("EQ-1", hours_after_start(19.5), hours_after_start(19.5), 1, 19.5),
        ],
    )
    assert hours_after_start(19.5) not in [
        row.opened_at for row in job.table.read_load(1).collect()
    ]


def test_incident_scan_is_pruned_to_batch_time_range(spark, capsys, tmp_path):
    job = FaultIncidents(spark, str(tmp_path / "job"))
    feed(
        job,
        tmp_path / "feed",
        [make_reading(hour, fault_detected=1) for hour in (0, 239)],
        [make_reading(240)],
    )
    incidents_df = job.stored_near(make_dataframe(spark, [make_reading(245)]))
    assert [file.split("/")[-2] for file in incidents_df.inputFiles()] == [
        "last_day=2025-02-12"
    ]
    incidents_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(last_fault_at,2025-02-12T23:00",
        capsys.readouterr().out,
    )


def test_late_rows_confirm_and_update_triggers(spark, tmp_path):
    def make_triggers(*hours):
        return [make_reading(hour, predictive_maintenance_trigger=1) for hour in hours]

    job = TriggerFollowUp(spark, str(tmp_path / "job"))
    batches = [
        [*make_triggers(5.9, 6, 20), make_reading(40, fault_detected=1)],
        [*make_triggers(35, 40, 41), make_reading(30, fault_detected=1)],
    ]
    assert_same_rows(
        feed(job, tmp_path / "feed", *batches).select("trigger_at", "fault_at"),
        [
            (hours_after_start(5.9), None),
            (hours_after_start(6), hours_after_start(30)),
            (hours_after_start(20), hours_after_start(30)),
            (hours_after_start(35), hours_after_start(40)),
            (hours_after_start(40), hours_after_start(40)),
            (hours_after_start(41), None),
        ],
    )


def test_follow_up_batch_reads_only_partitions_within_horizon(spark, tmp_path):
    job = TriggerFollowUp(spark, str(tmp_path / "job"), horizon=30 * HOUR)
    feed(
        job,
        tmp_path / "feed",
        [make_reading(hour, predictive_maintenance_trigger=1) for hour in (0, 239)],
    )
    (old_file,) = get_data_file_mtimes(
        f"{job.table.path}/load_id=0/reading_day={hours_after_start(0).date()}"
    )
    original_bytes = old_file.read_bytes()
    # Corrupt the file so that the next batch fails if it reads it.
    old_file.write_bytes(b"not Parquet")
    feed(job, tmp_path / "feed", [make_reading(269, fault_detected=1)])
    old_file.write_bytes(original_bytes)
    assert_same_rows(
        job.read().select("trigger_at", "fault_at"),
        [
            (hours_after_start(0), None),
            (hours_after_start(239), hours_after_start(269)),
        ],
    )


def test_multi_file_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    rows = generate_edge_case_tables()["sensor_readings"]
    for part in range(3):
        append_readings_file(tmp_path / "table", rows[part::3])
    job = DistinctReadings(spark, str(tmp_path / "job"))
    result_df = replay_readings(
        job, str(tmp_path / "table"), str(tmp_path / "feed"), parts=3
    )
    assert_same_rows(result_df, run_duckdb(odd_dir, streams_sql.STREAM_DEDUP_READINGS))
    assert job.table.next_load() == 3 and not any(
        job.table.read_load(load_id).isEmpty() for load_id in range(3)
    )
    assert not (tmp_path / "feed").exists()
