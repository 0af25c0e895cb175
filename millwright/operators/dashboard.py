"""Maintenance dashboard metrics, computed from the Gold equipment and failure summaries."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.numeric import mean_of_hundredths
from millwright.functions.sql import literal, aliased_columns, present

# Each dashboard visual maps to its measure, or to (category column, measure) for equipment charts.
_KPI_CARDS = {
    "kpi_total_faults": "total_faults",
    "kpi_maintenance_triggers": "maintenance_triggers",
    "kpi_avg_fault_rate": "avg_fault_rate_pct",
}
_EQUIPMENT_CHARTS = {
    "faults_by_equipment": ("equipment_id", "total_faults"),
    "cost_by_criticality": ("equipment_criticality", "avg_maintenance_cost_usd"),
}
_FAILURE_CHARTS = {
    "failure_type_distribution": "total_records",
    "repair_time_by_failure_type": "avg_repair_time_hours",
    "vibration_by_failure_type": "avg_vibration_ms2",
    "temperature_by_failure_type": "avg_temperature_c",
    "triggers_by_failure_type": "maintenance_triggers",
}


def _kpi_exprs(weighted: bool) -> dict[str, str]:
    weight_expr = "total_observations" if weighted else "1"
    return {
        "total_observations": "coalesce(sum(total_observations), 0)",
        "total_faults": "sum(total_faults)",
        "maintenance_triggers": "sum(maintenance_triggers)",
        "avg_fault_rate_pct": mean_of_hundredths("fault_rate_pct", weight_expr),
        "pooled_fault_rate_pct": "100 * sum(total_faults) / sum(total_observations)",
        "avg_maintenance_cost_usd": mean_of_hundredths(
            "avg_maintenance_cost_usd", weight_expr
        ),
    }


def compute_kpis(
    equipment: DataFrame,
    *kpi_names: str,
    by: Sequence[str] = (),
    weighted: bool = False,
) -> DataFrame:
    """Compute the named KPIs (all by default) for the whole fleet or grouped by the ``by`` columns.

    The ``avg_`` KPIs are means over the summary rows, so all equipment has equal weight.
    With ``weighted``, each row is weighted by its observation count instead.
    """
    exprs = _kpi_exprs(weighted)
    return equipment.groupBy(*by).agg(
        *aliased_columns({name: exprs[name] for name in kpi_names or exprs})
    )


def rollup_kpis(equipment: DataFrame, weighted: bool = False) -> DataFrame:
    """Compute all KPIs per criticality, plus a fleet-wide total row (``is_total``)."""
    criticality_kpis = compute_kpis(
        equipment, by=["equipment_criticality"], weighted=weighted
    )
    fleet_kpis = compute_kpis(equipment, weighted=weighted)
    return criticality_kpis.selectExpr("false AS is_total", "*").union(
        fleet_kpis.selectExpr("true", "NULL", "*")
    )


def filter_by_criticality(
    equipment: DataFrame, criticalities: Sequence[str]
) -> DataFrame:
    """Filter the summary to rows that exactly match a criticality selected in the slicer."""
    return equipment.filter(F.col("equipment_criticality").isin(list(criticalities)))


def worst_equipment(equipment: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` equipment by fault count per criticality, breaking ties by the lowest id.

    Spark applies the rank limit in each task before the shuffle, so each criticality partition
    receives only a few rows per upstream task rather than all of its equipment.
    """
    rank_expr = "row_number() OVER (PARTITION BY equipment_criticality ORDER BY total_faults DESC, equipment_id) AS place"
    return (
        equipment.filter(f"{present('equipment_id')} AND total_faults > 0")
        .selectExpr(
            "equipment_criticality",
            rank_expr,
            "equipment_id",
            "total_observations",
            "total_faults",
            "avg_maintenance_cost_usd",
        )
        .filter(f"place <= {top_n}")
    )


def failure_type_share(failures: DataFrame) -> DataFrame:
    """Return each failure type's record count and its percentage of all records."""
    record_counts = failures.select("failure_type", "total_records")
    grand_total = record_counts.agg(F.sum("total_records")).scalar()
    return record_counts.withColumn(
        "share_pct", F.expr("100 * total_records") / grand_total
    )


def failure_chart(failures: DataFrame, measure: str) -> DataFrame:
    """Select one measure per failure type from the failure summary, for a bar chart."""
    return failures.select("failure_type", measure)


def figures(equipment: DataFrame, failures: DataFrame) -> DataFrame:
    """Return a long-format table for BI tools with the ``value`` of each card and chart (``visual``) per ``category``.

    Every visual has fleet-wide rows (``is_total``). Visuals based on the equipment summary are also
    broken down by ``equipment_criticality`` to support the slicer. Cards have a null category.
    """

    def unpivot_measures(
        df: DataFrame,
        category: str,
        measures: Mapping[str, str],
        by: Sequence[str] = (),
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(visual)}, double({measure})"
            for visual, measure in measures.items()
        )
        return df.selectExpr(
            "*", f"stack({len(measures)}, {stack_args}) AS (visual, value)"
        ).selectExpr(
            "visual",
            f"{not by} AS is_total",
            f"string({by[0] if by else 'NULL'}) AS equipment_criticality",
            f"string({category}) AS category",
            "value",
        )

    visual_dfs = [unpivot_measures(failures, "failure_type", _FAILURE_CHARTS)]
    for by in ([], ["equipment_criticality"]):
        visual_dfs.append(
            unpivot_measures(
                compute_kpis(equipment, *_KPI_CARDS.values(), by=by),
                "NULL",
                _KPI_CARDS,
                by,
            )
        )
        for visual, (category, measure) in _EQUIPMENT_CHARTS.items():
            chart_df = compute_kpis(
                equipment, measure, by=list(dict.fromkeys([*by, category]))
            )
            visual_dfs.append(
                unpivot_measures(chart_df, category, {visual: measure}, by)
            )
    return reduce(DataFrame.union, visual_dfs)
