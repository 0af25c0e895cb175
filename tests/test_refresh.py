"""End-to-end tests for the full refresh and release publishing, from source files to stored outputs."""

from decimal import Decimal
from pathlib import Path

import pytest

from millwright.operators.cleaning import with_derived_columns
from millwright.plans import refresh, releases
from millwright.plans.refresh import OutputLayout, full_refresh, reconcile
from millwright.plans.releases import Releases
from tests.comparison import assert_same_rows, get_data_file_mtimes, collect_rows
from tests.plant import HEADER, make_csv_line, make_dataframe, make_reading
from tests.stops import Stopped, inject_failure


def write_fleet_readings(folder: Path, row_count: int) -> str:
    """Write CSV readings round-robin over 50 equipment IDs, with a fault every third row and a trigger every fourth."""
    lines = [
        make_csv_line(
            make_reading(
                sensor_id=f"SN-{i}",
                equipment_id=f"EQ-{i % 50}",
                equipment_criticality="Medium" if i % 2 else "High",
                fault_detected=int(i % 3 == 0),
                predictive_maintenance_trigger=int(i % 4 == 0),
                failure_type=["Overload", "Overheating", "None", "None"][i % 4],
            )
        )
        for i in range(row_count)
    ]
    folder.mkdir()
    (folder / "readings.csv").write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Run a full refresh of 500 readings over the output of one completed and one failed refresh of other data."""
    folder = tmp_path_factory.mktemp("refresh")
    output_root = str(folder / "out")
    full_refresh(spark, write_fleet_readings(folder / "older", 700), output_root)
    with pytest.raises(Stopped), inject_failure(refresh, "export_csv"):
        full_refresh(spark, write_fleet_readings(folder / "old", 30), output_root)
    return OutputLayout(output_root), full_refresh(
        spark, write_fleet_readings(folder / "new", 500), output_root
    )


def test_all_outputs_reconcile_with_latest_input(refreshed):
    row_counts = {
        "silver": 500,
        "gold_equipment": 50,
        "bi_equipment": 50,
        "gold_failure": 3,
        "bi_failure": 3,
        "criticality_analysis": 2,
    }
    assert_same_rows(
        reconcile(refreshed[1]),
        [(name, count, 500, 167, 125) for name, count in row_counts.items()],
    )


def test_criticality_analysis_matches_expected_values(refreshed):
    assert collect_rows(refreshed[1]["criticality_analysis"]) == [
        ("High", 250, 84, Decimal("33.60"), 125),
        ("Medium", 250, 83, Decimal("33.20"), 0),
    ]


def test_silver_is_queryable_with_sql(spark, refreshed):
    assert len(spark.table("sensor_maintenance").columns) == 30
    assert collect_rows(
        spark.sql("SELECT count(*) FROM sensor_maintenance WHERE fault_flag = 'Yes'")
    ) == [(167,)]


def test_gold_is_written_in_sorted_order(spark, refreshed):
    files = sorted(get_data_file_mtimes(refreshed[0].gold_equipment))
    stored_ids = [
        row.equipment_id
        for file in files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert stored_ids == sorted(f"EQ-{i}" for i in range(50))


def test_each_export_is_single_sorted_csv_with_header(refreshed):
    layout, outputs = refreshed
    (file,) = get_data_file_mtimes(layout.bi_equipment)
    header, *lines = file.read_text().splitlines()
    assert header.split(",") == outputs["gold_equipment"].columns
    assert lines[0] == "EQ-0,High,10,4,40.0,5,45.0,1.25,300.0,2.0"
    assert [line.split(",")[0] for line in lines] == sorted(
        f"EQ-{i}" for i in range(50)
    )
    (file,) = get_data_file_mtimes(layout.bi_failure)
    first_fields = [line.split(",")[0] for line in file.read_text().splitlines()]
    assert first_fields == ["failure_type", "None", "Overheating", "Overload"]


def test_failed_release_is_not_visible_and_resumes_without_rereading_source(
    spark, tmp_path
):
    release_store = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        release_store.current()
    release_store.publish(
        1, with_derived_columns(make_dataframe(spark, [make_reading()]))
    )
    second_release_df = with_derived_columns(
        make_dataframe(spark, [make_reading(), make_reading(1), make_reading(2)])
    )
    with pytest.raises(Stopped), inject_failure(releases, "failure_summary"):
        release_store.publish(2, second_release_df)
    assert {
        row.observations for row in reconcile(release_store.current()).collect()
    } == {1}

    silver_mtimes = get_data_file_mtimes(tmp_path / "2/silver")
    release_store.publish(
        2,
        second_release_df.filter(
            "raise_error('the source must not be read again') IS NULL"
        ),
    )
    assert {
        row.observations for row in reconcile(release_store.current()).collect()
    } == {3}
    assert get_data_file_mtimes(tmp_path / "2/silver") == silver_mtimes
