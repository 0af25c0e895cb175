"""Silver partitioned by reading day: full overwrites, and incremental loads that update only affected partitions."""

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import aliased_columns
from millwright.operators.cleaning import (
    DERIVED_SCHEMA,
    with_derived_columns,
    with_reading_day,
)
from millwright.record import RECORD_COLUMNS, RECORD_SCHEMA
from millwright.sources.day_table import DayTable
from millwright.sources.keyed_table import KeyedTable
from millwright.sources.sinks import replace_table


def _to_daily_silver(readings_df: DataFrame) -> DataFrame:
    return with_reading_day(
        with_derived_columns(readings_df.selectExpr(*RECORD_COLUMNS))
    )


def replace_daily_silver(readings_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Silver table at ``path``, partitioned by ``reading_day``, and return the stored table."""
    return replace_table(_to_daily_silver(readings_df), path, ["reading_day"])


def compute_partition_totals(silver_df: DataFrame) -> DataFrame:
    """Compute control totals for each daily partition of a Silver table."""
    return silver_df.groupBy("reading_day").agg(
        *aliased_columns(
            row_count="count(*)",
            flagged_faults="count_if(fault_flag = 'Yes')",
            flagged_triggers="count_if(maintenance_trigger_flag = 'Yes')",
            temperature_difference_sum="sum(temperature_difference_c)",
        )
    )


class DailyLoader:
    """Loads numbered batches of new readings into day-partitioned Silver and maintains its daily totals.

    A load's cost depends only on its own rows, however late they arrive: it appends files to their
    partitions and increments those days' totals without scanning previously loaded readings.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{RECORD_SCHEMA}, {DERIVED_SCHEMA}, reading_day date"
        self.silver = DayTable(spark, f"{root}/silver", schema)
        self.totals = KeyedTable(spark, f"{root}/daily_totals", ["reading_day"])

    def load(self, load_id: int, readings_df: DataFrame) -> None:
        """Append a load. Load IDs must increase; retrying a complete or partial load is idempotent."""
        if self.totals.is_committed(load_id):
            return
        self.silver.add_load(_to_daily_silver(readings_df), load_id)
        loaded_df = self.silver.read_load(load_id)
        totals_df = loaded_df.groupBy("reading_day").agg(
            *aliased_columns(row_count="count(*)", total_faults="sum(fault_detected)")
        )
        self.totals.accumulate(
            load_id, totals_df, {"row_count": "sum", "total_faults": "sum"}
        )

    def restatements(self, load_id: int) -> DataFrame:
        """Report a load's effect on each day (``new``, ``restated`` or ``untouched``), with row and fault counts."""
        snapshots_df = self.totals.read(as_of=load_id).selectExpr(
            "*", "true AS is_after"
        )
        if self.totals.versions()[0] < load_id:
            snapshots_df = snapshots_df.union(
                self.totals.read(as_of=load_id - 1).selectExpr("*", "false")
            )
        comparison_df = snapshots_df.groupBy("reading_day").agg(
            *aliased_columns(
                rows_before="max(IF(is_after, 0, row_count))",
                rows_after="max(IF(is_after, row_count, 0))",
                faults_before="max(IF(is_after, NULL, total_faults))",
                faults_after="max(IF(is_after, total_faults, NULL))",
            )
        )
        return comparison_df.selectExpr(
            "reading_day",
            "CASE rows_before WHEN 0 THEN 'new' WHEN rows_after THEN 'untouched' ELSE 'restated' END AS action",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            "faults_before",
            "faults_after",
        )
