"""Gold summary aggregations and the SQL criticality analysis.

Every measure is a count, sum or mean, so each task partially aggregates its rows before the shuffle
and a skewed group with a third of the table costs no more than any other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns, quoted

SILVER_VIEW = "sensor_maintenance"

EQUIPMENT_KEYS = ("equipment_id", "equipment_criticality")
FAILURE_KEYS = ("failure_type",)

_AVERAGED_COLUMNS = (
    "temperature_c",
    "vibration_ms2",
    "maintenance_cost_usd",
    "repair_time_hours",
)

# Input columns required by the equipment summary.
EQUIPMENT_INPUTS = (
    *EQUIPMENT_KEYS,
    "fault_detected",
    "predictive_maintenance_trigger",
    *_AVERAGED_COLUMNS,
)

# Aggregates that are additive across batches and groups. Indicator columns are summed directly.
TOTALS = {
    "readings": "count(*)",
    "faults": "sum(fault_detected)",
    "triggers": "sum(predictive_maintenance_trigger)",
    **{f"sum_{column}": f"sum({column})" for column in _AVERAGED_COLUMNS},
    **{f"count_{column}": f"count({column})" for column in _AVERAGED_COLUMNS},
}

_ROLLUP_TOTALS = {name: f"sum({name})" for name in TOTALS}

# Published measures derived from TOTALS. The fault rate divides before multiplying, in double precision.
MEASURES = {
    "total_observations": "readings",
    "total_records": "readings",
    "total_faults": "faults",
    "fault_rate_pct": "round(faults / readings * 100, 2)",
    "maintenance_triggers": "triggers",
    **{
        f"avg_{column}": f"round(try_divide(sum_{column}, count_{column}), 2)"
        for column in _AVERAGED_COLUMNS
    },
}

EQUIPMENT_MEASURES = (
    "total_observations",
    "total_faults",
    "fault_rate_pct",
    "maintenance_triggers",
    "avg_temperature_c",
    "avg_vibration_ms2",
    "avg_maintenance_cost_usd",
    "avg_repair_time_hours",
)
FAILURE_MEASURES = (
    "total_records",
    "total_faults",
    "maintenance_triggers",
    "avg_temperature_c",
    "avg_vibration_ms2",
    "avg_repair_time_hours",
    "avg_maintenance_cost_usd",
)

# This rate uses decimal arithmetic: 23 faults in 160 records round to 14.38, versus 14.37 in the equipment summary.
_CRITICALITY_ANALYSIS_SQL = """
    WITH totals AS (
        SELECT equipment_criticality,
               count(*) AS total_records,
               sum(fault_detected) AS total_faults,
               sum(predictive_maintenance_trigger) AS maintenance_triggers
        FROM IDENTIFIER(:view)
        GROUP BY ALL
    )
    SELECT equipment_criticality, total_records, total_faults,
           round(100.0 * total_faults / total_records, 2) AS fault_rate_pct,
           maintenance_triggers
    FROM totals
    ORDER BY equipment_criticality
"""


def aggregate_totals(silver_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the additive ``TOTALS`` for each group. Catalyst prunes any that are unused downstream."""
    return silver_df.groupBy(*keys).agg(*aliased_columns(TOTALS))


def get_measure_exprs(measures: Sequence[str]) -> list[str]:
    """Return ``selectExpr`` expressions that compute the named ``MEASURES`` from aggregated totals."""
    return [f"{MEASURES[measure]} AS {measure}" for measure in measures]


def summarize(
    silver_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sort: bool = True,
) -> DataFrame:
    """Compute the named ``MEASURES`` grouped by ``keys``. Null keys form a group, which sorts first."""
    summary_df = aggregate_totals(silver_df, keys).selectExpr(
        *map(quoted, keys), *get_measure_exprs(measures)
    )
    return summary_df.orderBy(*keys) if sort else summary_df


def equipment_summary(silver_df: DataFrame, sort: bool = True) -> DataFrame:
    """Compute reliability and maintenance measures by equipment and criticality."""
    return summarize(silver_df, EQUIPMENT_KEYS, EQUIPMENT_MEASURES, sort)


def failure_summary(silver_df: DataFrame, sort: bool = True) -> DataFrame:
    """Compute fault and maintenance measures by failure type. The type ``None`` is a string, not null."""
    return summarize(silver_df, FAILURE_KEYS, FAILURE_MEASURES, sort)


def register_silver_view(
    silver_df: DataFrame, view_name: str = SILVER_VIEW
) -> DataFrame:
    """Register Silver as a temporary view and return the view as a DataFrame."""
    silver_df.createOrReplaceTempView(view_name)
    return silver_df.sparkSession.table(view_name)


def criticality_analysis(
    silver_df: DataFrame, view_name: str = SILVER_VIEW
) -> DataFrame:
    """Register the Silver view and query record count, faults, fault rate and triggers by criticality."""
    register_silver_view(silver_df, view_name)
    return silver_df.sparkSession.sql(
        _CRITICALITY_ANALYSIS_SQL, args={"view": view_name}
    )


def failure_criticality_cube(silver_df: DataFrame) -> DataFrame:
    """Compute failure measures by type and criticality, with subtotals; ``grain`` is the aggregation level.

    The cube runs on totals pre-aggregated at the finest grain, which avoids duplicating readings
    for each grouping set while still weighting them equally at every level.
    """
    keys = ("failure_type", "equipment_criticality")
    grain_expr = "array('both', 'failure', 'criticality', 'total')[int(grouping_id())]"
    cube_df = (
        aggregate_totals(silver_df, keys)
        .cube(*keys)
        .agg(*aliased_columns(_ROLLUP_TOTALS, grain=grain_expr))
    )
    return cube_df.selectExpr("grain", *keys, *get_measure_exprs(FAILURE_MEASURES))


def summary_preview(
    silver_df: DataFrame, equipment_limit: int = 50, other_limit: int = 20
) -> DataFrame:
    """Union the first rows of the three sorted summaries, with row numbers. All three share one scan."""
    measures = ("total_records", "total_faults", "maintenance_triggers")
    all_keys = (*EQUIPMENT_KEYS, *FAILURE_KEYS)
    totals_df = aggregate_totals(silver_df, all_keys)
    preview_dfs = [
        totals_df.groupBy(*keys)
        .agg(*aliased_columns(_ROLLUP_TOTALS))
        .orderBy(*keys)
        .limit(row_limit)
        .selectExpr(f"'{name}' AS summary_name", *keys, *get_measure_exprs(measures))
        for name, keys, row_limit in (
            ("equipment", EQUIPMENT_KEYS, equipment_limit),
            ("failure", FAILURE_KEYS, other_limit),
            ("criticality", ("equipment_criticality",), other_limit),
        )
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY summary_name ORDER BY {', '.join(all_keys)}) AS row_no"
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), preview_dfs
    )
    return combined_df.selectExpr("summary_name", row_number_expr, *all_keys, *measures)
