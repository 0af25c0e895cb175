"""Tests for column name standardization and the derived flag and temperature difference columns."""

import pytest

from millwright.functions.naming import (
    normalized_name,
    standard_name,
    standard_name_expr,
)
from millwright.operators import cleaning
from millwright.record import FIELDS, RECORD_COLUMNS, STANDARD_HEADERS
from tests.comparison import collect_rows
from tests.plant import make_dataframe, make_reading


def test_headers_standardize_to_record_column_names():
    assert STANDARD_HEADERS == ("sensor_id", "timestamp", *RECORD_COLUMNS[2:])


def test_standard_name_is_case_insensitive_and_idempotent():
    for field, name in zip(FIELDS, STANDARD_HEADERS):
        assert standard_name(field.header.upper()) == name == standard_name(name)


def test_normalizing_changes_only_the_listed_symbols():
    assert normalized_name(" Flow-rate (m³/s²) 5%") == "_flow-rate_m³/s2_5pct"


def test_standard_name_expr_matches_python_implementation(spark):
    headers = [field.header for field in FIELDS] + [
        "ÖLSTAND (%)",
        "it's",
        " ",
        "Repair Time (hrs) 2",
    ]
    names_df = make_dataframe(
        spark, [(header,) for header in headers], "header string"
    ).selectExpr(standard_name_expr("header"))
    assert collect_rows(names_df) == [(standard_name(header),) for header in headers]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="A B.*a_b"):
        cleaning.standardize_names(spark.sql("SELECT 1 AS `A B`, 2 AS a_b, 3 AS c"))


def test_flags_are_yes_only_when_value_is_one(spark):
    rows = [
        make_reading(fault_detected=value, predictive_maintenance_trigger=value)
        for value in (1, 0, 2, -1, None)
    ]
    flags_df = cleaning.with_derived_columns(make_dataframe(spark, rows)).select(
        "fault_flag", "maintenance_trigger_flag"
    )
    assert collect_rows(flags_df) == [("Yes", "Yes")] + 4 * [("No", "No")]


def test_temperature_difference_is_signed_and_null_on_missing_input_or_overflow(spark):
    pairs = [(20, 25), (20, None), (None, 5), (2**31 - 1, -1)]
    rows = [
        make_reading(temperature_c=equipment_temp, ambient_temperature_c=ambient_temp)
        for equipment_temp, ambient_temp in pairs
    ]
    differences_df = cleaning.with_derived_columns(make_dataframe(spark, rows)).select(
        "temperature_difference_c"
    )
    assert collect_rows(differences_df) == [(-5,), (None,), (None,), (None,)]
