"""Tests for profiling and approximate queries with no fixed expected output, validated against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from millwright.operators import profiling, quality, sketches, skew, statistics
from millwright.queries import profiling as queries
from millwright.queries.common import read_raw_records, records
from millwright.record import FIELDS, MEASURE_COLUMNS, RECORD_COLUMNS
from tests.comparison import assert_same_rows, run_duckdb, collect_rows
from tests.plant import INF, NAN, SCHEMAS, make_dataframe, make_reading


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(
    sorted_values, estimates, probabilities, max_rank_error
):
    """Assert that each estimate occurs in ``sorted_values`` within ``max_rank_error`` of its target rank."""
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - max_rank_error
            <= probability * len(sorted_values)
            <= max_rank + max_rank_error
        )


def assert_estimate_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    preview_rows, source_rows = (
        Counter(map(repr, collect_rows(query(spark, data_dir))))
        for query in (queries.raw_preview, records)
    )
    assert preview_rows.total() == min(10, source_rows.total())
    assert preview_rows <= source_rows


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_numeric_summary_is_exact_except_for_quartiles(spark, data_dir):
    summary = queries.numeric_summary(spark, data_dir).collect()
    assert sorted(row.field_name for row in summary) == sorted(MEASURE_COLUMNS)
    for row in summary:
        values = np.sort(
            run_duckdb(data_dir, f"SELECT {row.field_name} FROM sensor_readings")
            .column(0)
            .drop_null()
        )
        with np.errstate(invalid="ignore"):
            expected = [
                len(values),
                values.mean(),
                values.std(ddof=1),
                values[0],
                values[-1],
            ]
        actual = [row["count"], row.mean, row.stddev, row["min"], row["max"]]
        assert actual == pytest.approx(expected, rel=1e-9, nan_ok=True)
        assert_quantiles_within_rank_error(
            values,
            [row.p25, row.p50, row.p75],
            [0.25, 0.5, 0.75],
            len(values) / 10_000 + 2,
        )


def test_numeric_summary_handles_small_and_all_null_columns(spark):
    df = make_dataframe(
        spark,
        [(1, 7, None), (2, None, None), (2, None, None), (4, None, None)],
        "a int, b int, c int",
    )
    assert_same_rows(
        profiling.numeric_summary(df, df.columns),
        [
            ("a", 4, 2.25, (19 / 12) ** 0.5, 1.0, 1.0, 2.0, 2.0, 4.0),
            ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("c", 0, *7 * [None]),
        ],
    )


def test_numeric_summary_stays_within_error_bound_across_many_partitions(spark):
    row_count = 400_000
    df = spark.range(row_count, numPartitions=130).selectExpr(
        "1e9 + id AS level", "IF(id = 0, 7, NULL) AS rare"
    )
    level, rare = profiling.numeric_summary(df, df.columns).collect()
    values = 1e9 + np.arange(row_count)
    assert [level["count"], level.mean, level.stddev] == pytest.approx(
        [row_count, values.mean(), values.std(ddof=1)], 1e-9
    )
    assert_quantiles_within_rank_error(
        values,
        [level.p25, level.p50, level.p75],
        [0.25, 0.5, 0.75],
        row_count / 10_000 + 2,
    )
    assert tuple(rare) == ("rare", 1, 7.0, None, *5 * [7.0])


def test_quartiles_are_deterministic_and_exact_at_zero_tolerance(spark):
    narrow_range_expr = "1 + id * 1e-15D AS crowded"
    df = spark.range(20_000).selectExpr(
        narrow_range_expr,
        "(id - 9000) * pow(10, id % 600 - 300) AS vast",
        "-id / 7 AS low",
    )
    exact = [
        np.sort(column)[[4999, 9999, 14_999]].tolist()
        for column in df.toArrow().columns
    ]

    def compute_quartiles(input_df, **kwargs):
        return [
            [row.p25, row.p50, row.p75]
            for row in profiling.numeric_summary(
                input_df, input_df.columns, **kwargs
            ).collect()
        ]

    assert compute_quartiles(df, tolerance=0) == exact
    assert compute_quartiles(df) == compute_quartiles(df.repartition(7))


def test_numeric_summary_sorts_nan_last_and_handles_empty_input(spark):
    df = make_dataframe(spark, [(1.0,), (INF,), (NAN,), (NAN,)], "v double")
    assert_same_rows(
        profiling.numeric_summary(df, ["v"]),
        [("v", 4, NAN, NAN, 1.0, 1.0, INF, NAN, NAN)],
    )
    assert_same_rows(
        profiling.numeric_summary(df.filter("v < 0"), ["v"]), [("v", 0, *7 * [None])]
    )


def test_profiling_supports_raw_column_names(spark, odd_dir):
    raw_df = read_raw_records(spark, odd_dir)
    assert profiling.null_counts(raw_df).columns == [field.header for field in FIELDS]
    assert (
        profiling.numeric_summary(raw_df, ["Vibration (m/s²)"]).first().field_name
        == "Vibration (m/s²)"
    )
    counts_df = profiling.categorical_distributions(
        raw_df, ["Fault Status", "Fault Detected"]
    )
    assert {
        row[1] for row in counts_df.groupBy("field_name").sum("count").collect()
    } == {raw_df.count()}


def test_quality_report_includes_custom_rules(spark):
    rule = quality.RowRule(
        "stopped_draws_nothing",
        "current_a",
        "operational_status = 'Stopped'",
        "current_a > 0",
    )
    rows = [
        make_reading(),
        *(
            make_reading(n, operational_status="Stopped", current_a=n - 1.0)
            for n in (1, 2)
        ),
    ]
    report_df = quality.rule_report(
        make_dataframe(spark, rows),
        make_dataframe(spark, [], SCHEMAS["measure_limits"]),
        [rule],
    )
    assert collect_rows(report_df.filter("NOT passed")) == [
        ("stopped_draws_nothing", "current_a", 2, 1, False)
    ]


def test_empty_table_fails_quality_gate(spark):
    with pytest.raises(quality.QualityError, match="no rows"):
        quality.enforce_quality(
            quality.rule_report(make_dataframe(spark, [])), tolerance=1
        )


def test_correlations_are_stable_with_large_offset_and_unpaired_outlier(spark):
    rows = [(1e9 + a, float(b), 0.1) for a, b in [(0, 1), (1, 3), (2, 2), (4, 5)]]
    rows += [(1e18, None, None), (1e9 + 7, 1.0, None)]
    expected = float(np.corrcoef([0, 1, 2, 4, 7], [1, 3, 2, 5, 1])[0, 1])
    result_df = statistics.compute_correlations(
        make_dataframe(spark, rows, "u double, v double, flat double"),
        ["u", "v", "flat"],
    )
    assert_same_rows(
        result_df,
        [("u", "v", 5, expected), ("u", "flat", 4, None), ("v", "flat", 4, None)],
        tolerance=1e-6,
    )


def test_approx_field_cardinality_is_within_tolerance(spark, data_dir):
    columns_by_field = {
        **{name: name for name in RECORD_COLUMNS},
        "whole_record": ", ".join(RECORD_COLUMNS),
    }
    count_exprs = ", ".join(
        f"count(DISTINCT row({columns})) AS {name}"
        for name, columns in columns_by_field.items()
    )
    (exact,) = run_duckdb(
        data_dir, f"SELECT {count_exprs} FROM sensor_readings"
    ).to_pylist()
    estimates = dict(collect_rows(queries.approx_field_cardinality(spark, data_dir)))
    assert estimates.keys() == exact.keys()
    for name, estimate in estimates.items():
        assert_estimate_within_tolerance(estimate, exact[name])


def test_field_cardinality_distinguishes_nulls_empty_strings_and_column_positions(
    spark,
):
    df = make_dataframe(
        spark, [("v", None), (None, "v"), ("", "v"), ("v", "")], "a string, b string"
    )
    assert_same_rows(
        sketches.estimate_field_cardinality(df),
        [("a", 3), ("b", 3), ("whole_record", 4)],
    )


def test_approx_active_sensors_are_within_tolerance(spark, data_dir):
    sensors_by_day = {
        day: sensors
        for day, sensors in collect_rows(
            run_duckdb(
                data_dir,
                """SELECT reading_time::DATE, list(sensor_id) FROM sensor_readings
                   WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL GROUP BY 1""",
            )
        )
    }
    estimates = queries.approx_active_sensors(spark, data_dir).collect()
    assert sorted(row.reading_day for row in estimates) == sorted(sensors_by_day)
    for day, observations, sensors_day, sensors_7d in estimates:
        assert observations == len(sensors_by_day[day])
        assert_estimate_within_tolerance(sensors_day, len(set(sensors_by_day[day])))
        assert_estimate_within_tolerance(
            sensors_7d,
            len(
                {
                    s
                    for offset in range(7)
                    for s in sensors_by_day.get(day - timedelta(offset), [])
                }
            ),
        )


def test_approx_equipment_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_duckdb(
        data_dir,
        """SELECT equipment_id, name, list(value ORDER BY value)
           FROM (UNPIVOT (SELECT equipment_id, temperature_c, vibration_ms2 FROM sensor_readings)
                 ON temperature_c, vibration_ms2)
           WHERE isfinite(value) GROUP BY 1, 2""",
    )
    values_by_group = {
        (equipment, field): sorted_values
        for equipment, field, sorted_values in collect_rows(groups)
    }
    for equipment, field, count, *estimates in queries.approx_equipment_quantiles(
        spark, data_dir
    ).collect():
        sorted_values = values_by_group.pop((equipment, field))
        assert count == len(sorted_values)
        assert_quantiles_within_rank_error(
            sorted_values, estimates, [0.5, 0.95, 0.99], count / 200 + 1
        )
    assert not values_by_group


def test_distinct_records_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    column_exprs = [
        "IF(id % 3 = 0, NULL, id) AS `a.b`",
        "IF(id % 2 = 0, 0D, double('-0.0')) AS zero",
        "double('nan') AS x",
    ]
    df = spark.range(9000, numPartitions=16).selectExpr(*column_exprs)
    partition_sizes_df = (
        profiling.distinct_records(df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 500
    assert_same_rows(profiling.duplicate_rows(df), [(9000, 6001, 2999)])
