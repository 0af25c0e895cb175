"""End-to-end tests for each CLI command, covering arguments, written tables and printed output."""

import json

import pytest

from millwright.cli import EXIT_DATA_REJECTED, EXIT_FAILURE, main
from millwright.logs import JsonFormatter
from millwright.plans.corrections import CorrectedReadings
from millwright.plans.deliveries import DeliveryLoader
from millwright.plans.gold import IncrementalGold, WarehouseCopy
from millwright.plans.refresh import OutputLayout
from millwright.plans.releases import Releases
from millwright.plans.training import ModelRegistry
from millwright.queries import dashboard_sql, loading_sql, refresh_sql
from millwright.queries.catalogue import discover_queries
from millwright.streaming.ingest import SilverIngest
from tests.comparison import assert_same_rows, run_duckdb
from tests.plant import HEADER, make_csv_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def csv_dir(tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    lines = [
        HEADER,
        make_csv_line(fault_detected="1"),
        make_csv_line(last_maintenance_date="13/01/2025"),
    ]
    (input_dir / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    return input_dir


def test_refresh_and_downstream_commands(spark, run, csv_dir, tmp_path):
    layout = OutputLayout(str(tmp_path / "out"))
    date_option = "dateFormat=dd/MM/yyyy"
    stdout = run(
        "refresh",
        "--input",
        csv_dir / "a.csv",
        "--output",
        layout.root,
        "--csv-option",
        date_option,
    )
    assert "50.00" in stdout.partition("Criticality analysis")[2]
    assert (
        spark.read.parquet(layout.silver)
        .filter("last_maintenance_date = '2025-01-13'")
        .count()
        == 1
    )

    assert "EQ-1" in run("dashboard", "--input", layout.root, "--criticality", "High")
    assert "EQ-1" not in run(
        "dashboard", "--input", layout.root, "--criticality", "Low"
    )
    run("dashboard", "--input", layout.root, "--output", tmp_path / "figures")
    assert (
        spark.read.parquet(str(tmp_path / "figures"))
        .select("visual")
        .distinct()
        .count()
        == 10
    )
    assert "460" in run(
        "sql", "--input", layout.root, "SELECT sum(voltage_v) FROM sensor_maintenance"
    )

    assert "insert" in run(
        "sync", "--input", layout.gold_equipment, "--output", tmp_path / "copy"
    )
    assert_same_rows(
        WarehouseCopy(spark, str(tmp_path / "copy")).read(),
        spark.read.parquet(layout.gold_equipment),
    )


def test_profile(run, csv_dir):
    stdout = run("profile", "--input", csv_dir)
    assert all(
        text in stdout for text in ("SN-1", "null_count", "stddev", "Preventive")
    )


def test_publish(run, csv_dir, tmp_path):
    assert "gold_failure" in run(
        "publish",
        "--input",
        csv_dir,
        "--output",
        tmp_path / "out",
        "--release",
        20250213,
    )
    assert "460" in run(
        "sql",
        "--input",
        tmp_path / "out",
        "SELECT sum(voltage_v) FROM sensor_maintenance",
    )
    assert (
        main(
            [
                "publish",
                "--input",
                str(csv_dir),
                "--output",
                str(tmp_path / "out"),
                "--release",
                "7",
            ]
        )
        == EXIT_FAILURE
    )


def test_release_failing_quality_checks_is_not_published(
    spark, run, caplog, csv_dir, tmp_path
):
    releases = Releases(spark, str(tmp_path / "out"))
    publish_args = [
        "publish",
        "--input",
        str(csv_dir),
        "--output",
        releases.root,
        "--release",
        "1",
        "--tolerance",
    ]
    assert main([*publish_args, "0.49"]) == EXIT_DATA_REJECTED
    assert "one_per_time on sensor_id (1 of 2)" in caplog.text
    with pytest.raises(FileNotFoundError):
        releases.current()
    run(*publish_args, "0.5")
    assert releases.current()["silver"].count() == 2


def test_land_and_check(run, csv_dir, tmp_path):
    assert "arrived_at" in run(
        "land", "--input", csv_dir, "--output", tmp_path / "landing"
    )
    assert "one_per_time" in run(
        "check", "--data", tmp_path / "landing", "--tolerance", 0.5
    )
    assert main(["check", "--data", str(tmp_path / "landing")]) == EXIT_DATA_REJECTED


def test_quarantine(spark, run, odd_dir, csv_dir, tmp_path):
    layout = OutputLayout(str(tmp_path / "out"))
    assert "missing_key" in run(
        "quarantine", "--data", odd_dir, "--output", layout.root
    )
    run("quarantine", "--input", csv_dir, "--output", layout.root)
    rejected = spark.read.parquet(layout.quarantine).drop("line_text")
    assert_same_rows(rejected, [(f"file:{csv_dir}/a.csv", 2, "ill_typed", 13)])


def test_load_deliveries(spark, run, odd_dir, tmp_path):
    run("load-deliveries", "--data", odd_dir, "--output", tmp_path)
    assert_same_rows(
        DeliveryLoader(spark, str(tmp_path)).contents(),
        run_duckdb(odd_dir, loading_sql.INCREMENTAL_FILE_LOAD),
    )


def test_load_readings(spark, run, odd_dir, tmp_path):
    readings_path = f"{odd_dir}/sensor_readings.parquet"
    assert "new" in run(
        "load-readings", "--input", readings_path, "--output", tmp_path, "--load-id", 1
    )
    gold = IncrementalGold(spark, f"{tmp_path}/equipment_summary")
    assert_same_rows(
        gold.read(), run_duckdb(odd_dir, refresh_sql.EQUIPMENT_PARQUET_SINK)
    )


def test_merge(spark, run, odd_dir, tmp_path):
    run("merge", "--data", odd_dir, "--output", tmp_path)
    assert_same_rows(
        CorrectedReadings(spark, str(tmp_path)).read(),
        run_duckdb(odd_dir, loading_sql.CORRECTIONS_MERGE),
    )


def test_stream(spark, run, csv_dir, tmp_path):
    for _ in range(2):
        run("stream", "silver", "--input", csv_dir, "--output", tmp_path / "job")
    assert SilverIngest(spark, str(tmp_path / "job")).read().count() == 2


def test_train_and_score(spark, run, sample_dir, odd_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    readings_path = f"{odd_dir}/sensor_readings.parquet"
    assert "Version: 1" in run(
        "train",
        "--data",
        sample_dir,
        "--models",
        registry.root,
        "--cutoff",
        "2025-02-10",
    )
    assert (
        min(
            registry.load().trigger_area_under_roc,
            registry.load().failure_type_mean_recall,
        )
        > 0.85
    )
    run(
        "score",
        "--input",
        readings_path,
        "--models",
        registry.root,
        "--output",
        tmp_path / "scored",
    )
    in_place_args = [
        "--input",
        str(tmp_path / "scored"),
        "--output",
        str(tmp_path / "scored"),
    ]
    assert main(["score", "--models", registry.root, *in_place_args]) == EXIT_FAILURE
    scored = spark.read.parquet(str(tmp_path / "scored")).filter(
        "score BETWEEN 0 AND 1 AND predicted_type IS NOT NULL"
    )
    assert_same_rows(
        scored.drop("score", "predicted_type"), spark.read.parquet(readings_path)
    )


def test_cutoff_is_accepted_only_by_reports_that_support_it(run, odd_dir):
    assert "EQ-" not in run(
        "report", "reading_anomaly_scores", "--data", odd_dir, "--cutoff", "2030-01-01"
    )
    assert (
        main(["report", "row_count", "--data", odd_dir, "--cutoff", "2030-01-01"])
        == EXIT_FAILURE
    )


def test_failed_write_is_logged_with_table_path(spark, caplog, csv_dir, tmp_path):
    layout = OutputLayout(str(tmp_path / "out"))
    failfast_args = ["--csv-option", "mode=FAILFAST"]
    assert (
        main(
            [
                "refresh",
                "--input",
                str(csv_dir),
                "--output",
                layout.root,
                *failfast_args,
            ]
        )
        == EXIT_FAILURE
    )
    entries = [json.loads(JsonFormatter().format(record)) for record in caplog.records]
    steps = [
        (entry["level"], entry["step"], entry["path"], entry["outcome"])
        for entry in entries
        if "step" in entry
    ]
    assert steps == [("ERROR", "replace_table", layout.silver, "failed")]


def test_report(spark, run, odd_dir, tmp_path):
    assert "share_pct" in run(
        "report",
        "failure_type_share",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "share",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "share")),
        run_duckdb(odd_dir, dashboard_sql.FAILURE_TYPE_SHARE),
    )


def test_list(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )


def test_missing_input_logs_error_and_writes_nothing(spark, caplog, tmp_path):
    assert (
        main(
            [
                "refresh",
                "--input",
                str(tmp_path / "missing"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "PATH_NOT_FOUND" in caplog.text
    assert not (tmp_path / "out").exists()
