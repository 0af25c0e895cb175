"""Tests for Gold summaries and dashboard KPIs against hand-computed results."""

from decimal import Decimal

from millwright.functions.numeric import mean_of_hundredths
from millwright.operators import dashboard, profiling, summaries
from tests.comparison import collect_rows
from tests.plant import make_dataframe, make_reading


def equipment(spark, rows):
    return summaries.equipment_summary(make_dataframe(spark, rows))


def test_double_and_decimal_fault_rates_differ_at_rounding_tie(spark):
    rows = [make_reading(fault_detected=int(i < 23)) for i in range(160)]
    assert equipment(spark, rows).first().fault_rate_pct == 14.37
    assert summaries.criticality_analysis(
        make_dataframe(spark, rows)
    ).first().fault_rate_pct == Decimal("14.38")


def test_summary_sums_raw_indicators_and_counts_null_rows(spark):
    summary = equipment(
        spark, [make_reading(fault_detected=value) for value in (1, 0, 2, None)]
    ).first()
    assert (
        summary.total_observations,
        summary.total_faults,
        summary.fault_rate_pct,
    ) == (4, 3, 75.0)


def test_all_null_group_has_null_aggregates(spark):
    summary = equipment(
        spark, [make_reading(fault_detected=None, temperature_c=None)]
    ).first()
    assert (
        summary.total_faults,
        summary.fault_rate_pct,
        summary.avg_temperature_c,
    ) == (None, None, None)


def test_averages_round_half_away_from_zero(spark):
    rows = [
        make_reading(vibration_ms2=0.125, temperature_c=-int(i == 0)) for i in range(8)
    ]
    summary = equipment(spark, rows).first()
    assert (summary.avg_vibration_ms2, summary.avg_temperature_c) == (0.13, -0.13)


def test_groups_sort_in_binary_order_with_nulls_first(spark):
    groups = [
        (None, "Low"),
        ("E10", None),
        ("E10", "High"),
        ("E10", "Low"),
        ("E2", "High"),
        ("e1", "High"),
    ]
    rows = [
        make_reading(equipment_id=equipment_id, equipment_criticality=criticality)
        for equipment_id, criticality in reversed(groups)
    ]
    assert [row[:2] for row in collect_rows(equipment(spark, rows))] == groups
    assert [
        row[:2]
        for row in collect_rows(
            profiling.frequencies(
                make_dataframe(spark, rows), *summaries.EQUIPMENT_KEYS
            )
        )
    ] == groups


def test_kpi_averages_are_unweighted_by_default(spark):
    summary_df = equipment(
        spark,
        [make_reading(equipment_id="a", fault_detected=1)]
        + 3 * [make_reading(equipment_id="b")],
    )
    assert collect_rows(
        dashboard.compute_kpis(
            summary_df, "avg_fault_rate_pct", "pooled_fault_rate_pct"
        )
    ) == [(50.0, 25.0)]
    assert collect_rows(
        dashboard.compute_kpis(summary_df, "avg_fault_rate_pct", weighted=True)
    ) == [(25.0,)]


def test_mean_of_hundredths_avoids_floating_point_error_at_rounding_tie(spark):
    values_df = make_dataframe(
        spark,
        [(1, 0.01), (1, 0.06), (2, -0.01), (2, -0.06), (3, None)],
        "k int, v double",
    )
    assert (0.01 + 0.06) / 2 < 0.035
    means_df = spark.sql(
        f"SELECT {mean_of_hundredths('v')} FROM {{figures}} GROUP BY k ORDER BY k",
        figures=values_df,
    )
    assert collect_rows(means_df) == [(0.04,), (-0.04,), (None,)]
