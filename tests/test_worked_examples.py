"""Tests for each report on small synthetic inputs with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from millwright.queries.catalogue import discover_queries
from tests.comparison import assert_same_rows
from tests.plant import (
    HEADER,
    INF,
    NAN,
    hours_after_start,
    make_csv_line,
    make_reading,
    write_landing_tables,
)

FAULT_FIELDS = {"fault_detected": 1}
TRIGGER_FIELDS = {"predictive_maintenance_trigger": 1}


@pytest.fixture
def report(spark, tmp_path):
    def run_query(name, readings=(), **tables):
        return discover_queries()[name](
            spark, write_landing_tables(tmp_path, sensor_readings=readings, **tables)
        )

    return run_query


def day(offset):
    """Return the date `offset` days after the start date, which is a Monday."""
    return hours_after_start(24 * offset).date()


def test_deduplication_keeps_entire_latest_arrival_and_breaks_ties_by_greatest_values(
    report,
):
    rows = [
        *2 * [make_reading(0, voltage_v=240)],
        make_reading(0, voltage_v=None, arrived_at=hours_after_start(1)),
        make_reading(1, voltage_v=None, current_a=99.0),
        make_reading(1, voltage_v=0, current_a=1.0),
        make_reading(1, sensor_id="sn-1"),
        make_reading(1, sensor_id=None),
        make_reading(reading_time=None),
    ]
    assert_same_rows(
        report("silver_dedup", rows).select(
            "sensor_id", "reading_time", "voltage_v", "current_a", "copies"
        ),
        [
            ("SN-1", hours_after_start(0), None, 8.5, 3),
            ("SN-1", hours_after_start(1), 0, 1.0, 2),
            ("sn-1", hours_after_start(1), 230, 8.5, 1),
        ],
    )


def test_latest_change_upserts_or_deletes_all_readings_with_matching_key(report):
    def make_change(change_id, change_hour, change_kind, reading_hour, **fields):
        return {
            **make_reading(reading_hour, **fields),
            "change_id": change_id,
            "changed_at": hours_after_start(change_hour),
            "change_kind": change_kind,
        }

    rows = 2 * [make_reading(0), make_reading(1), make_reading(2)] + [
        make_reading(0, sensor_id=None)
    ]
    changes = [
        make_change(1, 20, "upsert", 0, voltage_v=None),
        make_change(2, 10, "delete", 0),
        make_change(3, 10, "upsert", 1),
        make_change(4, 10, "delete", 1),
        make_change(5, 10, "DELETE", 2),
        *2 * [make_change(6, 10, "upsert", 3, voltage_v=6)],
        make_change(7, 10, "delete", 0, sensor_id=None),
    ]
    merged_df = report("corrections_merge", rows, reading_corrections=changes)
    assert_same_rows(
        merged_df.select("sensor_id", "reading_time", "voltage_v", "change_id"),
        [
            ("SN-1", hours_after_start(0), None, 1),
            *2 * [("SN-1", hours_after_start(2), 230, None)],
            ("SN-1", hours_after_start(3), 6, 6),
            (None, hours_after_start(0), 230, None),
        ],
    )


BREAKDOWN_READINGS = [
    make_reading(0),
    make_reading(10),
    make_reading(10, **FAULT_FIELDS),
    make_reading(60, **FAULT_FIELDS),
    make_reading(70, fault_detected=2),
    make_reading(100, **FAULT_FIELDS),
    make_reading(5, equipment_id="once", **FAULT_FIELDS),
    make_reading(20, equipment_id=None),
    make_reading(reading_time=None),
]


def test_fault_episode_ends_at_next_healthy_timestamp(report):
    assert_same_rows(
        report("fault_episodes", BREAKDOWN_READINGS),
        [
            (
                "EQ-1",
                hours_after_start(10),
                hours_after_start(60),
                2,
                hours_after_start(70),
                60.0,
            ),
            ("EQ-1", hours_after_start(100), hours_after_start(100), 1, None, None),
            ("once", hours_after_start(5), hours_after_start(5), 1, None, None),
        ],
    )


def test_availability_counts_transitions_but_not_initial_state(report):
    assert_same_rows(
        report("equipment_availability", BREAKDOWN_READINGS),
        [
            ("EQ-1", 40.0, 60.0, 2, 1, 20.0, 60.0, 0.4),
            ("once", 0.0, 0.0, 0, 0, None, None, None),
        ],
    )


def test_status_spelling_variant_does_not_count_as_stop(report):
    statuses = [
        "Running",
        "RUNNING",
        None,
        "\N{NO-BREAK SPACE}Running ",
        "Idle",
        "Towed",
        "Running",
        "Stopped",
    ]
    rows = [
        make_reading(hour, operational_status=status)
        for hour, status in enumerate(statuses)
    ]
    assert_same_rows(
        report("equipment_utilisation", rows),
        [("EQ-1", 5.0, 1.0, 0.0, 0.0, 1.0, 5 / 7, 2)],
    )


def test_reverting_to_earlier_criticality_starts_new_period(report):
    ratings = [
        (0, "High"),
        (30, "Low"),
        (30, "High"),
        (40, None),
        (50, "high"),
        (60, "High"),
    ]
    assert_same_rows(
        report(
            "criticality_history",
            [
                make_reading(hour, equipment_criticality=rating)
                for hour, rating in ratings
            ],
        ),
        [
            ("EQ-1", 1, "High", hours_after_start(0), hours_after_start(50), False),
            ("EQ-1", 2, "high", hours_after_start(50), hours_after_start(60), False),
            ("EQ-1", 3, "High", hours_after_start(60), None, True),
        ],
    )


def test_pareto_breaks_ties_in_binary_order_and_includes_fault_free_equipment(report):
    faults = [("EQ-2", 1), ("EQ-10", 1), ("z", 1), ("z", 1), ("a", 2), (None, 1)]
    assert_same_rows(
        report(
            "fault_pareto",
            [
                make_reading(equipment_id=equipment_id, fault_detected=flag)
                for equipment_id, flag in faults
            ],
        ),
        [
            ("z", 2, 1, 0.5),
            ("EQ-10", 1, 2, 0.75),
            ("EQ-2", 1, 3, 1.0),
            ("a", 0, 4, 1.0),
        ],
    )


def test_fault_trend_window_includes_six_preceding_calendar_days(report):
    null_measures = {"temperature_c": None, "vibration_ms2": None}
    rows = [
        make_reading(0, **FAULT_FIELDS),
        make_reading(23, **null_measures),
        make_reading(6 * 24, **null_measures),
        make_reading(7 * 24, temperature_c=50),
    ]
    assert_same_rows(
        report("equipment_fault_trend", rows).drop("equipment_id"),
        [
            (day(0), 2, 1, 45, 1.25, 1 / 2),
            (day(6), 1, 0, None, None, 1 / 3),
            (day(7), 1, 0, 50, 1.25, 0.0),
        ],
    )


def test_hourly_series_interpolates_gaps_up_to_one_day_and_never_extrapolates(report):
    points = [
        (0.5, 10, NAN),
        (1.5, 20, 2.0),
        (1.5, 20, None),
        (1.5, 40, INF),
        (25.5, 54, None),
        (26, None, 7.0),
    ]
    rows = [
        make_reading(
            hour, temperature_c=temperature, vibration_ms2=vibration, current_a=None
        )
        for hour, temperature, vibration in points
    ]
    expected = [
        (hours_after_start(1), 20.0, None),
        *((hours_after_start(hour), 28.5 + hour, None) for hour in range(2, 26)),
        (hours_after_start(26), None, 7.0),
    ]
    series_df = report(
        "equipment_hourly_series",
        [*rows, make_reading(0.1, equipment_id="between hours")],
    )
    assert_same_rows(series_df, [("EQ-1", *row, None) for row in expected])


def test_maintenance_log_reports_most_frequent_type_and_days_since_previous_service(
    report,
):
    def make_service_reading(service_date, service_type, cost):
        return make_reading(
            last_maintenance_date=service_date,
            maintenance_type=service_type,
            maintenance_cost_usd=cost,
        )

    type_cost_pairs = [("b", 1), ("a", 0), *6 * [(None, 0)]]
    rows = [
        *(make_service_reading(day(0), *pair) for pair in type_cost_pairs),
        make_service_reading(day(9), None, None),
        make_service_reading(None, "a", 5),
    ]
    assert_same_rows(
        report("maintenance_event_log", rows),
        [
            ("EQ-1", day(0), 8, "a", 0.13, 2.0, None),
            ("EQ-1", day(9), 1, None, None, 2.0, 9),
        ],
    )


def test_maintenance_effect_compares_seven_days_before_and_after_service(report):
    no_service_fields = {"last_maintenance_date": None}
    rows = [
        make_reading(-7 * 24 - 1, **no_service_fields),
        make_reading(-7 * 24, vibration_ms2=3.0, **FAULT_FIELDS, **no_service_fields),
        make_reading(-1, vibration_ms2=None, **no_service_fields),
        make_reading(23, last_maintenance_date=day(0), **FAULT_FIELDS),
        make_reading(8 * 24 - 1, **no_service_fields),
        make_reading(8 * 24, last_maintenance_date=day(99)),
    ]
    assert_same_rows(
        report("maintenance_effect", rows),
        [
            ("EQ-1", day(0), 2, 1, 0.5, 0.0, 3.0, 1.25),
            ("EQ-1", day(99), 0, 0, None, None, None, None),
        ],
    )


def test_next_service_is_due_after_median_interval(report):
    rows = [
        make_reading(40 * 24, last_maintenance_date=day(offset))
        for offset in (0, 10, 23, 41)
    ]
    assert_same_rows(
        report("service_schedule", [*rows, make_reading(equipment_id="new")]),
        [
            ("EQ-1", day(40), 3, day(23), 12, day(35), 5),
            ("new", day(0), 1, date(2025, 1, 30), None, None, None),
        ],
    )


def test_survival_keeps_censored_cycles_at_risk_until_they_end(report):
    observations = [
        ("a", 0, 1),
        ("a", 2, 1),
        ("a", 3, 1),
        ("b", 1, 0),
        ("b", 2, 2),
        ("c", 4, 1),
        ("d", 5, 0),
        ("e", -1, 1),
    ]
    rows = [
        make_reading(
            24 * age_days,
            equipment_id=equipment_id,
            fault_detected=flag,
            last_maintenance_date=day(0),
        )
        for equipment_id, age_days, flag in observations
    ]
    assert_same_rows(
        report("fault_free_survival", 2 * rows),
        [(2, 4, 1, 1, 0.75), (4, 2, 1, 0, 0.375), (5, 1, 0, 1, 0.375)],
    )


def test_reporting_gap_must_exceed_three_median_intervals(report):
    # The intervals are 1, 1, 1, 3, 6 and 7 hours, so their median is 2.
    rows = [make_reading(hour) for hour in (0, 0, 1, 2, 3, 6, 12, 19)] + [
        make_reading(99, sensor_id="once")
    ]
    assert_same_rows(
        report("sensor_reporting_gaps", rows),
        [("SN-1", hours_after_start(12), hours_after_start(19), 25_200.0, 7200.0)],
    )


def test_stuck_sensor_run_spans_nulls_and_days_until_value_changes(report):
    points = [
        (0, 1.0),
        (1, 1.0),
        (2, 0.5),
        (3, None),
        (30, 0.5),
        (30, 0.5),
        (60, 0.5),
        (61, 2.0),
        (62, 2.0),
    ]
    rows = [
        make_reading(hour, sensor_id="LG-1", vibration_ms2=vibration)
        for hour, vibration in points
    ]
    conflicting_rows = [
        *(make_reading(hour) for hour in range(5)),
        make_reading(2, vibration_ms2=9.0),
    ]
    assert_same_rows(
        report("stuck_sensors", conflicting_rows, logger_readings=rows),
        [
            (
                "LG-1",
                hours_after_start(2),
                hours_after_start(60),
                3,
                0.5,
                hours_after_start(61),
            )
        ],
    )


def test_neighbour_faults_are_within_ten_metres_and_same_clock_hour(report):
    faults = [
        ("a", 0, -6, 0, 0),
        ("B", 0.9, 0, 8, 0),
        ("far", 0, -6, -10, 1),
        ("late", 1, -6, 0, 0),
        ("a", 0.5, -6, 0, 0),
    ]
    faults += [("a", 7, 0, 0, 0), ("B", 7, 0, 0, 0), ("nowhere", 7, 0, 0, None)]
    rows = [
        make_reading(hour, equipment_id=equipment_id, x=x, y=y, z=z, **FAULT_FIELDS)
        for equipment_id, hour, x, y, z in faults
    ]
    assert_same_rows(
        report("neighbour_fault_pairs", rows),
        [("B", "a", 2, hours_after_start(0), hours_after_start(7))],
    )


def test_drift_is_ks_statistic_between_consecutive_weeks(report):
    currents = [
        (167.9, 1.0),
        (0, 2.0),
        (0, 2.0),
        (0, 4.0),
        (168, 2.0),
        (168, 5.0),
        (168, NAN),
        (3 * 168, 1.0),
    ]
    drift_df = report(
        "weekly_measure_drift",
        [make_reading(hour, current_a=value) for hour, value in currents],
    )
    assert_same_rows(
        drift_df.filter("field_name IN ('current_a', 'power_w')"),
        [("current_a", day(7), 2, 4, 0.5), ("power_w", day(7), 3, 4, 0.0)],
    )


def test_field_leaking_trigger_has_one_bit_of_mutual_information(report):
    rows = [
        make_reading(failure_type="Overload", **TRIGGER_FIELDS),
        make_reading(failure_type=None, **TRIGGER_FIELDS),
        make_reading(),
        make_reading(),
    ]
    leakage_df = report(
        "trigger_leakage_screen",
        [*rows, make_reading(predictive_maintenance_trigger=2)],
    )
    assert_same_rows(
        leakage_df.filter("field_name IN ('failure_type', 'fault_status')"),
        [("failure_type", 4, 1.0, 2), ("fault_status", 4, 0.0, 0)],
    )


def test_worst_equipment_ranks_top_ten_by_indicator_sum_and_excludes_zero_faults(
    report,
):
    rows = [
        make_reading(equipment_id=f"EQ-{i}", fault_detected=1 + (i == 9))
        for i in range(12)
    ]
    rows += [
        make_reading(
            equipment_id=equipment_id, equipment_criticality=None, fault_detected=flag
        )
        for equipment_id, flag in [("a", 0), ("b", 1)]
    ]
    worst_df = report(
        "worst_equipment", [*rows, make_reading(equipment_id=None, fault_detected=5)]
    )
    ranking = [
        ("High", rank, f"EQ-{i}")
        for rank, i in enumerate([9, 0, 1, 10, 11, 2, 3, 4, 5, 6], 1)
    ]
    assert_same_rows(
        worst_df.select("equipment_criticality", "place", "equipment_id"),
        [*ranking, (None, 1, "b")],
    )


FAILURE_READINGS = [
    *3 * [make_reading(temperature_c=10)],
    make_reading(failure_type=None, temperature_c=50, fault_detected=2),
]


def test_cube_distinguishes_null_group_from_subtotal_and_weights_readings_equally(
    report,
):
    assert_same_rows(
        report("failure_criticality_cube", FAILURE_READINGS).select(
            "grain",
            "failure_type",
            "equipment_criticality",
            "total_records",
            "total_faults",
            "avg_temperature_c",
        ),
        [
            ("both", "None", "High", 3, 0, 10.0),
            ("both", None, "High", 1, 2, 50.0),
            ("failure", "None", None, 3, 0, 10.0),
            ("failure", None, None, 1, 2, 50.0),
            ("criticality", None, "High", 4, 2, 20.0),
            ("total", None, None, 4, 2, 20.0),
        ],
    )


def test_failure_type_shares_include_none_label_and_null(report):
    assert_same_rows(
        report("failure_type_share", FAILURE_READINGS),
        [("None", 3, 75.0), (None, 1, 25.0)],
    )


def test_temperature_bands_round_down(report):
    rows = [
        make_reading(temperature_c=temperature, fault_detected=flag)
        for temperature, flag in [(19, 1), (20, 1), (24, 2), (None, 0)]
    ]
    assert_same_rows(
        report("fault_rate_by_temperature_band", rows).drop("equipment_criticality"),
        [(-5, 1, 1, 0, 1.0), (0, 2, 1, 0, 0.5), (None, 1, 0, 0, 0.0)],
    )


def test_null_counts_as_one_value_distinct_from_empty_string(report):
    rows = [
        make_reading(sensor_id=sensor_id, arrived_at=hours_after_start(hour))
        for hour, sensor_id in enumerate([None, None, "", "a", "A", "a"])
    ]
    assert_same_rows(report("duplicate_rows", rows), [(6, 4, 2)])
    assert_same_rows(report("key_cardinality", rows), [(4, 1)])
    assert {
        column: count
        for column, count in report("null_counts", rows).first().asDict().items()
        if count
    } == {"sensor_id": 2}


def test_profile_compares_values_after_casting(report):
    csv_lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(voltage_v="+230"),
        "  ",
        *(make_csv_line(voltage_v=v) for v in ("ERR", "", "1.5")),
    ]
    profile_df = report(
        "raw_profile_report",
        sensor_csv_lines=[
            (1, line_number, line) for line_number, line in enumerate(csv_lines)
        ],
    )
    assert_same_rows(
        profile_df.filter("field_name IN ('voltage_v', 'timestamp')"),
        [("voltage_v", 5, 2, 3, 2, 2), ("timestamp", 5, 2, 0, 1, 5)],
    )


def test_preview_returns_first_fifty_rows_in_binary_order_with_nulls_first(report):
    preview_df = report(
        "summary_preview",
        [make_reading(equipment_id=f"EQ-{i}" if i else None) for i in range(60)],
    )
    assert_same_rows(
        preview_df.filter("row_no <= 3 OR row_no >= 50").select(
            "summary_name", "row_no", "equipment_id", "total_records"
        ),
        [
            *(
                ("equipment", *row, 1)
                for row in [(1, None), (2, "EQ-1"), (3, "EQ-10"), (50, "EQ-53")]
            ),
            ("failure", 1, None, 60),
            ("criticality", 1, None, 60),
        ],
    )


def test_flags_misplaced_and_colliding_headers(report):
    rows = [(1, 0, "SENSOR_ID,Voltage (V),voltage_v,,"), (1, 1, "data"), (2, 0, " ")]
    assert_same_rows(
        report("standardize_csv_headers", sensor_csv_lines=rows).drop(
            "file_id", "raw_name"
        ),
        [
            (1, "sensor_id", True, False),
            (2, "voltage_v", False, True),
            (3, "voltage_v", True, True),
            (4, None, False, False),
            (5, None, False, False),
        ],
    )


def test_variants_map_to_most_frequent_spelling_with_ties_broken_by_sort_order(report):
    labels = [
        "dust",
        "dust",
        "Dust",
        "\N{IDEOGRAPHIC SPACE}dust",
        "calm",
        "Calm",
        "du st",
        None,
    ]
    assert_same_rows(
        report(
            "label_variants", [make_reading(external_factors=label) for label in labels]
        ).drop("field_name"),
        [
            ("Dust", 1, "dust", 2),
            ("\N{IDEOGRAPHIC SPACE}dust", 1, "dust", 2),
            ("calm", 1, "Calm", 1),
        ],
    )


def test_decomposed_accents_are_variants_but_missing_accents_and_plain_digits_are_not(
    report,
):
    labels = [
        "café m²",
        "café m²",
        "cafe\N{COMBINING ACUTE ACCENT} m²",
        "cafe m²",
        "café m2",
    ]
    variants_df = report(
        "label_variants", [make_reading(external_factors=label) for label in labels]
    )
    assert_same_rows(
        variants_df.select("variant", "usual_spelling"), [(labels[2], labels[0])]
    )


def test_arrival_delay_is_in_calendar_days_and_never_negative(report):
    rows = [
        make_reading(23, arrived_at=hours_after_start(hour))
        for hour in (-5, 23, 24, 72)
    ] + [make_reading(reading_time=None)]
    assert_same_rows(
        report("arrival_completeness", rows),
        [(day(0), 0, 2, 0.5), (day(0), 1, 1, 0.75), (day(0), 3, 1, 1.0)],
    )


def test_malformed_line_is_counted_under_its_first_validation_error(report):
    csv_lines = [
        HEADER,
        make_csv_line(),
        "",
        "a,b",
        make_csv_line(sensor_id="", x="1.5"),
        make_csv_line(equipment_id=""),
    ]
    rows = [(1, line_number, line) for line_number, line in enumerate(csv_lines)] + [
        (2, 0, HEADER)
    ]
    assert_same_rows(
        report("csv_delivery_health", sensor_csv_lines=rows), [(1, 4, 1, 1, 1, 0.75)]
    )
