"""Merge upserts, deletes and newly landed readings into a stored readings table."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.sql import aliased_columns
from millwright.operators.changes import apply_changes, diff_tables, get_latest_changes
from millwright.operators.cleaning import with_reading_day
from millwright.record import READING_KEY, RECORD_COLUMNS, RECORD_SCHEMA
from millwright.sources.day_table import Day, DayTable
from millwright.sources.keyed_table import KeyedTable
from millwright.sources.workspace import checkpoint_rows

log = logging.getLogger(__name__)


class CorrectedReadings:
    """Readings partitioned by day, each with the ``change_id`` that wrote it, if any.

    A separate table stores the latest change per key, including delete tombstones. This prevents an out-of-order
    change from overwriting a newer one, and ensures a reading that lands after its correction is still corrected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = DayTable(
            spark,
            f"{root}/readings",
            f"{RECORD_SCHEMA}, change_id bigint, reading_day date",
        )
        self.applied = KeyedTable(spark, f"{root}/applied_changes", READING_KEY)
        self.landed = KeyedTable(spark, f"{root}/landed_totals", ["reading_day"])

    def store(self, readings_df: DataFrame) -> None:
        """Sync the table with the full set of landed readings and apply the recorded changes to them.

        Control totals over three columns identify the days changed since the last run. Only those are rewritten.
        """
        control_totals = aliased_columns(
            row_count="count(*)",
            checksum=f"sum(hash({', '.join(READING_KEY)}, arrived_at))",
        )
        current_totals_df = (
            with_reading_day(readings_df).groupBy("reading_day").agg(*control_totals)
        )
        previous_totals_df = (
            self.landed.read() if self.landed.versions() else current_totals_df.limit(0)
        )
        diff_df = checkpoint_rows(
            diff_tables(previous_totals_df, current_totals_df, ["reading_day"])
        )
        uncorrected_df = with_reading_day(
            readings_df.selectExpr(*RECORD_COLUMNS, "bigint(NULL) AS change_id")
        )
        self._restate(self.table.days_of(diff_df), uncorrected_df)
        changed_totals_df = diff_df.selectExpr(
            "* EXCEPT (action)", "action = 'delete' AS deleted"
        )
        self.landed.commit(self.landed.next_version(), changed_totals_df)

    def merge(
        self, corrections_df: DataFrame, readings_df: DataFrame | None = None
    ) -> None:
        """Apply corrections and ``store`` the readings, if provided, writing each affected partition once.

        The merge is idempotent and order-independent. Already recorded changes trigger no partition rewrites.
        """
        latest_df = with_reading_day(get_latest_changes(corrections_df))
        if self.applied.versions():
            keys_df = latest_df.select(*READING_KEY)
            existing_df = checkpoint_rows(
                self.applied.read(
                    narrow=lambda df: df.join(keys_df, list(READING_KEY), "left_semi")
                )
            )
            latest_df = with_reading_day(
                get_latest_changes(latest_df.unionByName(existing_df))
            ).subtract(existing_df)
        self.applied.commit(
            max(self.applied.next_version(), self.table.next_load()), latest_df
        )
        if readings_df is None:
            self._restate()
        else:
            self.store(readings_df)

    def read(self) -> DataFrame:
        """Return the stored readings with the 27 record columns and ``change_id``."""
        return self.table.read().drop("reading_day")

    def _restate(
        self, reload_days: Collection[Day] = (), uncorrected_df: DataFrame | None = None
    ) -> None:
        """Rewrite partitions with pending changes and reload ``reload_days`` from ``uncorrected_df``.

        Changes are committed first, and each load's ID is the last change version it includes. Versions
        above the latest load ID are therefore pending, even after an interrupted run.
        """
        latest_version, days = self.applied.next_version() - 1, set(reload_days)
        if latest_version >= self.table.next_load():
            days |= self.table.days_of(
                self.applied.history(since=self.table.next_load())
            )

        def apply_corrections(df: DataFrame) -> DataFrame:
            if reload_days:
                df = df.filter(~_build_day_filter(reload_days)).unionByName(
                    uncorrected_df.filter(_build_day_filter(reload_days))
                )
            if latest_version < 0:
                return df
            return apply_changes(
                df,
                self.applied.read(
                    narrow=lambda changes_df: changes_df.filter(_build_day_filter(days))
                ),
            )

        log.info("Restating %d days of %s", len(days), self.table.path)
        if days:
            self.table.restate(days, apply_corrections, latest_version)


def _build_day_filter(days: Collection[Day]) -> Column:
    day_column = F.col("reading_day")
    return F.when(day_column.isNull(), None in days).otherwise(
        day_column.isin([day for day in days if day])
    )
