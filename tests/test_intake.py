"""Tests for ingesting raw CSV files into the landing zone. The files and malformed lines are synthetic."""

import os
import re
from collections import Counter
from datetime import UTC
from unittest import mock

import pytest

from millwright.plans import intake
from millwright.plans.deliveries import DeliveryLoader
from millwright.plans.intake import land_csv_files
from millwright.queries.catalogue import discover_queries
from millwright.sources import landing
from tests.comparison import assert_same_rows, get_data_file_mtimes
from tests.plant import (
    HEADER,
    SCHEMAS,
    hours_after_start,
    make_csv_line,
    make_dataframe,
    make_reading,
)
from tests.stops import Stopped, inject_failure


def deliver(path, offset_hours, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    mtime = hours_after_start(offset_hours).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def test_ingestion_populates_landing_tables_and_preserves_limits(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    limits = make_dataframe(spark, [("z", 0.0, 9.0)], SCHEMAS[landing.MEASURE_LIMITS])
    limits.write.parquet(landing.table_path(landing_dir, landing.MEASURE_LIMITS))
    deliver(
        tmp_path / "csv/north hall/a [1]{2}*%20.csv",
        5,
        make_csv_line(),
        "",
        make_csv_line(voltage_v="ERR"),
    )
    deliver(tmp_path / "csv/a.csv", 7)
    land_csv_files(spark, str(tmp_path / "csv"), landing_dir)

    for name, schema in SCHEMAS.items():
        expected_dtypes = make_dataframe(spark, [], schema).dtypes
        assert (
            spark.read.parquet(landing.table_path(landing_dir, name)).dtypes[
                : len(expected_dtypes)
            ]
            == expected_dtypes
        )
    expected = [
        make_reading(arrived_at=hours_after_start(5)),
        make_reading(arrived_at=hours_after_start(5), voltage_v=None),
    ]
    assert_same_rows(
        landing.readings(spark, landing_dir), make_dataframe(spark, expected)
    )
    lines = landing.read_csv_lines(spark, landing_dir).join(
        landing.deliveries(spark, landing_dir), "file_id"
    )
    assert_same_rows(
        lines.select("arrived_at", "line_no"),
        [
            (hours_after_start(7), 0),
            *((hours_after_start(5), line_no) for line_no in range(4)),
        ],
    )
    assert_same_rows(landing.measure_limits(spark, landing_dir), limits)
    for name, expected_count in {
        "csv_quarantine_load": 1,
        "stream_dedup_readings": 2,
        "stuck_sensors": 0,
    }.items():
        assert discover_queries()[name](spark, landing_dir).count() == expected_count


def test_only_rewritten_files_count_as_redeliveries(spark, tmp_path):
    loader = DeliveryLoader(spark, str(tmp_path / "lake"))
    landing_dir = str(tmp_path / "landing")
    deliver(tmp_path / "csv/kept.csv", 1, make_csv_line())
    for offset_hours, line_count in ((2, 3), (30, 2)):
        deliver(
            tmp_path / "csv/resent.csv", offset_hours, *line_count * [make_csv_line()]
        )
        land_csv_files(spark, str(tmp_path / "csv"), landing_dir)
        loader.load(
            landing.deliveries(spark, landing_dir),
            landing.read_csv_lines(spark, landing_dir),
        )
    contents = loader.contents().selectExpr(
        "substring_index(file_name, '/', -1)", "deliveries", "row_count"
    )
    assert_same_rows(contents, [("kept.csv", 1, 1), ("resent.csv", 2, 2)])


def test_incremental_ingestion_and_load_read_only_new_and_changed_files(
    spark, tmp_path
):
    input_dir = tmp_path / "csv"
    landing_dir = str(tmp_path / "landing")
    for name in ("kept", "grown"):
        deliver(input_dir / name, 10, make_csv_line(sensor_id="first"))
    assert land_csv_files(spark, str(input_dir), landing_dir) == [1]
    assert land_csv_files(spark, str(input_dir), landing_dir) == []
    loader = DeliveryLoader(spark, str(tmp_path / "lake"))
    loader.load(
        landing.deliveries(spark, landing_dir),
        landing.read_csv_lines(spark, landing_dir),
    )
    first_run_mtimes = get_data_file_mtimes(
        landing.run_path(landing_dir, landing.CSV_LINES, 1)
    )

    # Size and mtime are unchanged, so the new content could only be detected by reading the file.
    deliver(input_dir / "kept", 10, make_csv_line(sensor_id="other"))
    deliver(input_dir / "grown", 10, make_csv_line(sensor_id="first and more"))
    deliver(input_dir / "backfill", -90_000, make_csv_line(sensor_id="old"))
    assert land_csv_files(spark, str(input_dir), landing_dir, files_per_run=1) == [2, 3]
    deliveries = landing.deliveries(spark, landing_dir).selectExpr(
        landing.RUN_COLUMN, "substring_index(file_name, '/', -1)", "action"
    )
    assert_same_rows(
        deliveries,
        [
            (1, "kept", "new"),
            (1, "grown", "new"),
            (2, "backfill", "new"),
            (3, "grown", "changed"),
        ],
    )
    assert sorted(
        row.sensor_id for row in landing.readings(spark, landing_dir).collect()
    ) == [*2 * ["first"], "first and more", "old"]
    assert (
        get_data_file_mtimes(landing.run_path(landing_dir, landing.CSV_LINES, 1))
        == first_run_mtimes
    )

    lines = landing.read_csv_lines(spark, landing_dir)
    for file in first_run_mtimes:
        # Corrupt the first run's files so that the load fails if it scans them.
        file.write_bytes(b"not Parquet")
    loader.load(landing.deliveries(spark, landing_dir), lines)
    assert loader.silver.read().count() == 3


def test_small_files_are_packed_into_tasks_regardless_of_session_config(
    spark, settings, tmp_path
):
    settings("spark.sql.files.openCostInBytes", "4m")
    settings("spark.sql.files.maxPartitionBytes", "16m")
    sc = spark.sparkContext
    file_count = 50 * sc.defaultParallelism
    for i in range(file_count):
        deliver(tmp_path / f"csv/{i}.csv", 1, make_csv_line())
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        land_csv_files(spark, str(tmp_path / "csv"), str(tmp_path / "landing"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("small files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < file_count / 2
    )
    assert landing.readings(spark, str(tmp_path / "landing")).count() == file_count
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


@pytest.mark.parametrize(
    "files, scans",
    [
        ({"small": 1}, {"small": 1}),
        ({"small": 1, "large": 100}, {"small": 1, "large": 2}),
    ],
)
def test_only_files_exceeding_split_size_are_scanned_twice(
    spark, settings, capsys, tmp_path, files, scans
):
    settings("spark.sql.files.maxPartitionBytes", "2k")
    settings("spark.sql.maxMetadataStringLength", 10_000)
    for name, line_count in files.items():
        deliver(tmp_path / "csv" / name, 1, *line_count * [make_csv_line()])
    with mock.patch.object(
        intake, "write_table", wraps=intake.write_table
    ) as write_spy:
        land_csv_files(spark, str(tmp_path / "csv"), str(tmp_path / "landing"))
    for call in write_spy.call_args_list:
        call.args[0].explain()
    assert (
        Counter(re.findall(r"FileScan text.*/csv/(\w+)", capsys.readouterr().out))
        == scans
    )


@pytest.mark.parametrize(
    "limit", [0, 2000, 10**6], ids=["by split", "both ways", "whole"]
)
def test_line_numbers_are_preserved_for_large_small_and_edge_case_files(
    spark, settings, monkeypatch, tmp_path, limit
):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    monkeypatch.setattr(intake, "split_size", lambda *_: limit)
    input_dir = tmp_path / "csv"
    landing_dir = str(tmp_path / "landing")
    files = {
        "large": [make_csv_line(sensor_id=str(i)) for i in range(100)],
        "repeats": [make_csv_line(), "", make_csv_line(), " ", ",,,"],
        "header only": [],
    }
    for name, lines in files.items():
        deliver(input_dir / name, 1, *lines)
    (input_dir / "line ends").write_bytes(b"\na\r\nb\rc\n")
    land_csv_files(spark, str(input_dir), landing_dir)

    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([HEADER, *lines])
    ]
    expected += [("line ends", *line) for line in enumerate(["", "a", "b", "c"])]
    stored = landing.read_csv_lines(spark, landing_dir).join(
        landing.deliveries(spark, landing_dir), "file_id"
    )
    assert_same_rows(
        stored.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "line_text"
        ),
        expected,
    )


@pytest.mark.parametrize("step", ["number_lines", "parse_lines", "mark_committed"])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, step
):
    input_dir = tmp_path / "csv"
    landing_dir = str(tmp_path / "landing")
    deliver(input_dir / "a.csv", 1, make_csv_line(sensor_id="a"))
    with pytest.raises(Stopped), inject_failure(intake, step):
        land_csv_files(spark, str(input_dir), landing_dir)
    deliver(input_dir / "b.csv", 0, make_csv_line(sensor_id="b"))
    land_csv_files(spark, str(input_dir), landing_dir)
    assert_same_rows(
        landing.readings(spark, landing_dir).select("sensor_id"), [("a",), ("b",)]
    )
    assert (
        landing.read_csv_lines(spark, landing_dir)
        .join(landing.deliveries(spark, landing_dir), "file_id", "full")
        .count()
        == 4
    )


def test_rejects_externally_created_landing_directory(spark, odd_dir, tmp_path):
    with pytest.raises(FileExistsError):
        land_csv_files(spark, str(tmp_path), odd_dir)
