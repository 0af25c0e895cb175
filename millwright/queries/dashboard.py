"""KPI and chart queries for the maintenance dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import dashboard, statistics, summaries
from millwright.plans.refresh import OutputLayout, refresh_dashboard
from millwright.sources import landing
from millwright.sources.sinks import replace_table
from millwright.sources.workspace import create_scratch_folder


def _build_equipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.equipment_summary(landing.readings(spark, data_dir), sort=False)


def _build_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.failure_summary(landing.readings(spark, data_dir), sort=False)


def criticality_slice(
    spark: SparkSession, data_dir: str, chosen: Sequence[str] = ("High", "Medium")
) -> DataFrame:
    """Return the equipment summary filtered to the selected criticality levels."""
    return dashboard.filter_by_criticality(
        _build_equipment_summary(spark, data_dir), chosen
    )


def kpi_total_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of faults across the fleet."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir), "total_faults"
    )


def kpi_maintenance_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of maintenance triggers across the fleet."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir), "maintenance_triggers"
    )


def kpi_avg_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the per-equipment fault rates."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir), "avg_fault_rate_pct"
    )


def kpi_avg_maintenance_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the per-equipment mean maintenance costs."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir), "avg_maintenance_cost_usd"
    )


def faults_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total faults per equipment ID, summed across criticality levels."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir), "total_faults", by=["equipment_id"]
    )


def cost_by_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the per-equipment mean maintenance costs, by criticality level."""
    return dashboard.compute_kpis(
        _build_equipment_summary(spark, data_dir),
        "avg_maintenance_cost_usd",
        by=["equipment_criticality"],
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all KPIs per criticality level, with a fleet-wide total."""
    return dashboard.rollup_kpis(_build_equipment_summary(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both Gold tables and use them to publish all card and chart metrics for each slicer selection."""
    layout = OutputLayout(create_scratch_folder(spark))
    equipment = replace_table(
        _build_equipment_summary(spark, data_dir), layout.gold_equipment
    )
    failures = replace_table(
        _build_failure_summary(spark, data_dir), layout.gold_failure
    )
    return refresh_dashboard(equipment, failures, f"{layout.root}/dashboard")


def worst_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten equipment IDs by fault count in each criticality level, with their maintenance costs."""
    return dashboard.worst_equipment(_build_equipment_summary(spark, data_dir))


def failure_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure type's record count and percentage of all records."""
    return dashboard.failure_type_share(_build_failure_summary(spark, data_dir))


def repair_time_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean repair time per failure type."""
    return dashboard.failure_chart(
        _build_failure_summary(spark, data_dir), "avg_repair_time_hours"
    )


def vibration_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vibration per failure type."""
    return dashboard.failure_chart(
        _build_failure_summary(spark, data_dir), "avg_vibration_ms2"
    )


def temperature_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per failure type."""
    return dashboard.failure_chart(
        _build_failure_summary(spark, data_dir), "avg_temperature_c"
    )


def triggers_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of maintenance triggers per failure type."""
    return dashboard.failure_chart(
        _build_failure_summary(spark, data_dir), "maintenance_triggers"
    )


def failure_criticality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance measures by failure type and criticality, with subtotals."""
    return summaries.failure_criticality_cube(landing.readings(spark, data_dir))


def fault_rate_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize faults and triggers, bucketed by the difference between equipment and ambient temperature."""
    return statistics.summarize_temperature_bands(landing.readings(spark, data_dir))
