"""Tests for physical query plans and hot key salting."""

import re

import pytest
from pyspark.sql import functions as F

from millwright.operators import (
    cleaning,
    profiling,
    reliability,
    summaries,
    timeline,
    vibration,
)
from millwright.operators.skew import salted_join
from millwright.queries import dashboard
from millwright.queries.catalogue import discover_queries
from millwright.queries.common import read_raw_records
from millwright.sources import landing
from tests.comparison import assert_same_rows
from tests.plant import make_dataframe


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_plan_has_no_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in plan_of(
        cleaning.to_silver(read_raw_records(spark, odd_dir))
    )


def test_summary_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(summaries.equipment_summary(landing.readings(spark, odd_dir)))
    assert set(re.findall(r"(\w+):\w+", plan.partition("ReadSchema")[2])) == set(
        summaries.EQUIPMENT_INPUTS
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan.partition("Exchange hashpartitioning")[2]


def test_criticality_filter_is_pushed_down(spark, odd_dir, plan_of):
    assert "PushedFilters: [In(equipment_criticality" in plan_of(
        dashboard.criticality_slice(spark, odd_dir)
    )


def test_kpi_avoids_global_sort_and_prunes_unused_measures(spark, odd_dir, plan_of):
    plan = plan_of(dashboard.kpi_total_faults(spark, odd_dir))
    assert "rangepartitioning" not in plan
    assert "vibration_ms2" not in plan


@pytest.mark.parametrize("name", ["summary_preview", "dashboard_overview"])
def test_report_sections_share_one_scan(spark, odd_dir, plan_of, name):
    report_df = discover_queries()[name](spark, odd_dir)
    report_df.collect()
    assert plan_of(report_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_worst_equipment_applies_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(dashboard.worst_equipment(spark, odd_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "raw_profile_report",
        "null_counts",
        "key_cardinality",
        "categorical_distributions",
        "trigger_leakage_screen",
        "label_variants",
        "approx_field_cardinality",
        "approx_active_sensors",
        "failure_criticality_cube",
        "equipment_availability",
        "maintenance_effect",
        "maintenance_cost_model",
    ],
)
def test_reports_scan_once_without_joins_or_python_udfs(spark, odd_dir, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "report, slice_moments",
    [
        (vibration.rolling_alerts, 1),
        (reliability.availability, 500),
        (profiling.numeric_summary, 500),
    ],
    ids=[
        "alerts with crowded slices",
        "availability of a large table",
        "numeric summary",
    ],
)
def test_reports_with_planning_pass_scan_input_at_most_twice(
    spark, monkeypatch, odd_dir, report, slice_moments
):
    monkeypatch.setattr(timeline, "MAX_SLICE_MOMENTS", slice_moments)
    readings_df = landing.readings(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)
    row_count = readings_df.count()

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = readings_df.mapInArrow(count_rows_read, readings_df.schema)
    # Stub count(), since Parquet serves it from metadata without reading any rows.
    instrumented_df.count = lambda: row_count
    report(instrumented_df).collect()
    assert row_count <= rows_read.value <= 2 * row_count


@pytest.fixture
def hot_join(spark, settings):
    """Return 9,000 skewed rows (half with join key 0, a sixth with null) and a lookup with two rows for key 0."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE WHEN id % 6 < 3 THEN 0 WHEN id % 6 < 5 THEN id END AS k"
    skewed_df = spark.range(9000, numPartitions=16).selectExpr("id", key_expr)
    return skewed_df, make_dataframe(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (-1, "e")],
        "k bigint, v string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(hot_join, how):
    skewed_df, lookup_df = hot_join
    joined_df = salted_join(skewed_df, lookup_df, ["k"], how)
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "k", how).select(joined_df.columns)
    )


def test_salted_join_distributes_hot_key_across_partitions(hot_join):
    skewed_df, lookup_df = hot_join
    partition_ids_df = salted_join(
        skewed_df, lookup_df.where("v != 'b'"), ["k"], "left"
    ).select(F.spark_partition_id().alias("task"))
    assert (
        max(row["count"] for row in partition_ids_df.groupBy("task").count().collect())
        < 1.5 * 9000 / 8
    )


def test_salted_join_skips_salting_without_hot_keys(hot_join, plan_of):
    skewed_df, lookup_df = hot_join
    assert "salt" not in plan_of(
        salted_join(skewed_df.where("k > 0"), lookup_df, ["k"])
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(hot_join):
    skewed_df, lookup_df = hot_join
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed_df, lookup_df, ["k"], "full")
    with pytest.raises(ValueError, match="types"):
        salted_join(skewed_df, lookup_df.selectExpr("int(k) AS k"), ["k"])
