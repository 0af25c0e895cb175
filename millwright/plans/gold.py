"""Incrementally update stored copies of the Gold equipment summary without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.changes import diff_tables
from millwright.operators.summaries import (
    EQUIPMENT_KEYS,
    EQUIPMENT_MEASURES,
    TOTALS,
    get_measure_exprs,
    aggregate_totals,
)
from millwright.sources.keyed_table import KeyedTable

_SUMMARY_COLUMNS = (*EQUIPMENT_KEYS, *EQUIPMENT_MEASURES)


class IncrementalGold:
    """The equipment summary, stored with its underlying sums and counts to support incremental updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, EQUIPMENT_KEYS)

    def update(self, run_id: int, new_readings_df: DataFrame) -> None:
        """Upsert the groups affected by a run's new readings. Run IDs must increase; repeating a run is a no-op."""
        self.add_totals(run_id, aggregate_totals(new_readings_df, EQUIPMENT_KEYS))

    def add_totals(self, run_id: int, totals_df: DataFrame) -> None:
        """Like ``update``, but for readings already reduced to one row per group by ``aggregate_totals``."""
        self.table.accumulate(
            run_id,
            totals_df,
            combine=dict.fromkeys(TOTALS, "sum"),
            finish=lambda df: df.selectExpr(
                "*", *get_measure_exprs(EQUIPMENT_MEASURES)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current summary, equivalent to a full rebuild from all loaded readings."""
        return self.table.read().selectExpr(*_SUMMARY_COLUMNS)

    def history(self) -> DataFrame:
        """Return each group's state after every ``run`` that updated it."""
        return self.table.history().selectExpr("version AS run", *_SUMMARY_COLUMNS)


class WarehouseCopy:
    """A replica of the equipment summary, synced by writing only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, EQUIPMENT_KEYS)

    def sync(self, summary_df: DataFrame) -> DataFrame:
        """Sync the replica with the summary in one commit and return the inserts, updates and deletes."""
        version = self.table.next_version()
        if version > 0:
            changes_df = diff_tables(self.read(), summary_df, EQUIPMENT_KEYS)
        else:
            changes_df = summary_df.selectExpr("'insert' AS action", "*")
        self.table.commit(
            version, changes_df.selectExpr("*", "action = 'delete' AS deleted")
        )
        return self.table.history(since=version).selectExpr("action", *_SUMMARY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the replica's current rows."""
        return self.table.read().selectExpr(*_SUMMARY_COLUMNS)
