"""Tests for CSV file reading, schema inference and loading with quarantine. Malformed lines are synthetic."""

from datetime import datetime

import pytest

from millwright.operators.cleaning import standardize_names, to_silver
from millwright.operators.csv_checks import (
    PASSES_FAST_PATH,
    infer_types,
    number_lines,
    validate_lines,
    with_inferred_types,
)
from millwright.plans.quarantine import QUARANTINE_COLUMNS, load_with_quarantine
from millwright.record import FIELDS
from millwright.sources import landing
from millwright.sources.archive import data_lines, parse_lines, restore_csv_files
from millwright.sources.csv_files import (
    read_sensor_csv,
    read_text_lines,
    read_untyped_csv,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.plant import HEADER, SCHEMAS, make_csv_line, make_dataframe


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_fields_map_by_position_regardless_of_header(spark, tmp_path):
    write_csv(
        tmp_path / "plant1/monday/a.csv",
        ",".join(reversed(HEADER.split(","))),
        make_csv_line(sensor_id="a"),
    )
    write_csv(
        tmp_path / "plant2/b.csv",
        "only,two",
        make_csv_line(sensor_id="b") + ",spare",
        "",
        "c,,229",
    )
    write_csv(tmp_path / "header_only.csv", HEADER)
    records = standardize_names(read_sensor_csv(spark, str(tmp_path)))
    assert_same_rows(
        records.select("sensor_id", "voltage_v", "z"),
        [("a", 230, 0), ("b", 230, 0), ("c", 229, None)],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        HEADER,
        make_csv_line(temperature_c="25.5", last_maintenance_date="1/2/2024"),
    )
    (record,) = standardize_names(read_sensor_csv(spark, str(tmp_path))).collect()
    null_columns = [name for name, value in record.asDict().items() if value is None]
    assert null_columns == ["temperature_c", "last_maintenance_date"]
    assert record.failure_type == "None"


def test_reader_archive_and_quarantine_all_reject_nonstandard_formats(spark, tmp_path):
    cases = [
        ("vibration_ms2", "98.6F", 8),
        ("current_a", "2d", 4),
        ("power_w", "0x1p3", 6),
        ("last_maintenance_date", "2025-01-13 noon", 13),
        ("last_maintenance_date", "2025-1-3", 13),
        ("reading_time", "2025-1-3 1:2:3", 2),
    ]
    raw_lines = [
        make_csv_line(sensor_id=text, **{name: text}) for name, text, _ in cases
    ]
    write_csv(tmp_path / "a.csv", HEADER, *raw_lines)
    lines = make_dataframe(
        spark,
        [(1, line_no, text) for line_no, text in enumerate(raw_lines, 1)],
        SCHEMAS["sensor_csv_lines"],
    )
    expected = [(text, field_no) for _, text, field_no in cases]
    for records in (read_sensor_csv(spark, str(tmp_path)), parse_lines(lines)):
        silver = collect_rows(to_silver(records))
        assert_same_rows(
            [
                (row[0], field_no)
                for row in silver
                for field_no, value in enumerate(row, 1)
                if value is None
            ],
            expected,
        )
    assert_same_rows(
        validate_lines(lines)
        .filter("reason = 'ill_typed'")
        .select("Sensor_ID", "field_no"),
        expected,
    )


def test_dropmalformed_and_failfast_apply_to_nonstandard_formats(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        HEADER,
        make_csv_line(power_w=""),
        make_csv_line(vibration_ms2="98.6F"),
    )
    assert (
        len(read_sensor_csv(spark, str(tmp_path), mode="DROPMALFORMED").collect()) == 1
    )
    with pytest.raises(Exception, match="Ill-typed Vibration.*98.6F"):
        read_sensor_csv(spark, str(tmp_path), mode="FAILFAST").collect()


def test_reader_options_are_forwarded(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", HEADER, make_csv_line(last_maintenance_date="13/01/2025")
    )
    (record,) = read_sensor_csv(spark, str(tmp_path), dateFormat="dd/MM/yyyy").collect()
    assert str(record["Last Maintenance Date"]) == "2025-01-13"
    with pytest.raises(Exception, match="Ill-typed Last Maintenance Date: 13/01/2025"):
        read_sensor_csv(spark, str(tmp_path), mode="FAILFAST").collect()


def test_restored_files_match_archived_lines(spark, settings, odd_dir, tmp_path):
    settings("spark.sql.files.maxRecordsPerFile", 7)
    lines = landing.read_csv_lines(spark, odd_dir)
    restored = read_sensor_csv(
        spark, restore_csv_files(lines.repartition(5), str(tmp_path / "csv"))
    )
    assert_same_rows(restored, parse_lines(lines))


@pytest.mark.parametrize("order", [1, -1])
def test_single_value_can_widen_inferred_type(spark, order):
    cases = [
        ("1", "-2", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "61.5", "double"),
        ("1", " 230", "double"),
        ("1", "9" * 20, "double"),
        ("1", "9,5", "string"),
        ("2025-01-13", None, "date"),
        ("2025-01-13", "2025-01-13 10:00:00", "timestamp"),
        ("2025-01-13", "2025", "string"),
        ("2025-01-13", "2025-02-30", "string"),
        (None, None, "string"),
    ]
    *rows, expected = zip(*cases)
    untyped = make_dataframe(
        spark, rows[::order], ",".join(f"c{i} string" for i in range(len(cases)))
    )
    assert (
        tuple(row[1] for row in sorted(collect_rows(infer_types(untyped)))) == expected
    )


def test_schema_inference_handles_truncated_header(spark, tmp_path):
    write_csv(tmp_path / "a.csv", HEADER.rpartition(",")[0], make_csv_line())
    typed = with_inferred_types(read_untyped_csv(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed.dtypes] == [field.type for field in FIELDS]
    assert collect_rows(typed)[0][:3] == ("SN-1", datetime(2025, 2, 3), 230)


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 500)
    files = {
        tmp_path / "large.csv": [f"line {n}" for n in range(400)],
        tmp_path / "b/small.csv": ["a", "", "a"],
    }
    for path, lines in files.items():
        write_csv(path, *lines)
    expected = [
        (f"file:{path}", *line)
        for path, lines in files.items()
        for line in enumerate(lines)
    ]
    assert_same_rows(number_lines(read_text_lines(spark, str(tmp_path))), expected)


def test_lines_passing_fast_path_match_full_validation(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    raw_lines = [make_csv_line(last_maintenance_date=date) for date in dates]
    raw_lines += [
        make_csv_line(reading_time=f"2025-01-31 {time}")
        for time in ("23:59:59", "24:00:00", "10:60:00", "10:00:60")
    ]
    # Mutate a valid line by deleting or replacing one character at each position.
    line = make_csv_line()
    raw_lines += [
        line[:i] + replacement + line[i + 1 :]
        for i in range(len(line))
        for replacement in ["", *' ,"-.9e\\']
    ]
    lines = make_dataframe(
        spark, [(1, 1, text) for text in raw_lines], SCHEMAS["sensor_csv_lines"]
    )
    fast_path_lines = lines.filter(PASSES_FAST_PATH)
    assert fast_path_lines.count() > 2 * 365
    assert_same_rows(
        parse_lines(fast_path_lines),
        validate_lines(fast_path_lines)
        .filter("reason IS NULL")
        .drop(*QUARANTINE_COLUMNS),
    )


def test_every_data_line_is_either_in_silver_or_in_quarantine(spark, odd_dir, tmp_path):
    lines = landing.read_csv_lines(spark, odd_dir)
    load_with_quarantine(lines.limit(20), str(tmp_path))
    tables = load_with_quarantine(lines, str(tmp_path))
    valid_lines = data_lines(lines).join(
        tables["quarantine"], ["file_id", "line_no"], "left_anti"
    )
    assert_same_rows(tables["silver"], to_silver(parse_lines(valid_lines)))
    assert {row.reason for row in tables["quarantine"].collect()} == {
        "field_count",
        "ill_typed",
        "missing_key",
    }
