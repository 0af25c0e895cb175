"""Incremental loading of delivered CSV files, where a redelivered file replaces its earlier rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import aliased_columns
from millwright.operators.cleaning import DERIVED_SCHEMA, to_silver
from millwright.operators.skew import salted_join
from millwright.record import STANDARD_SCHEMA
from millwright.sources.archive import parse_lines
from millwright.sources.day_table import DayTable
from millwright.sources.keyed_table import KeyedTable
from millwright.sources.landing import filter_lines_by_file_range
from millwright.sources.workspace import checkpoint_rows

log = logging.getLogger(__name__)

# Among deliveries with the same file name, the one with the highest key supplies the file's rows.
_RECENCY_KEY = "struct(arrived_at, file_id)"


class DeliveryLoader:
    """Loads deliveries into Silver and records them in a ledger.

    Silver is partitioned by delivery arrival day. New deliveries and the ones they supersede
    are recent, so a run rewrites a few partitions and never reads the rest.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            f"{STANDARD_SCHEMA}, {DERIVED_SCHEMA}, file_id bigint, arrival_day date"
        )
        self.silver = DayTable(spark, f"{root}/silver", schema, day="arrival_day")
        self.ledger = KeyedTable(spark, f"{root}/ledger", ["file_id"])

    def load(self, deliveries_df: DataFrame, lines_df: DataFrame) -> None:
        """Load deliveries not yet in the ledger, reading their content from the archived lines.

        The ledger is committed last. A run interrupted before that commit is reprocessed, first
        removing any rows it had already written for its deliveries.
        """
        version = self.ledger.next_version()
        manifest_df = deliveries_df.selectExpr(
            "file_id", "file_name", "arrived_at", "true AS is_new"
        )
        if version > 0:
            loaded_df = self.ledger.read().selectExpr(
                "file_id", "file_name", "arrived_at", "false AS is_new"
            )
            manifest_df = manifest_df.join(loaded_df, "file_id", "left_anti").union(
                loaded_df
            )
        affected_df = checkpoint_rows(_find_affected_deliveries(manifest_df))
        days = self.silver.days_of(affected_df)
        if version > 0 and not days:
            log.info("No new deliveries")
            return

        inserts_df = _build_silver_rows(
            affected_df.filter("holds_rows").select("file_id", "arrival_day"), lines_df
        )
        log.info("Restating %d days of %s", len(days), self.silver.path)
        self.silver.restate(
            days,
            lambda df: salted_join(
                df, affected_df, ["file_id"], "left_anti"
            ).unionByName(inserts_df),
        )
        self.ledger.commit(
            version,
            affected_df.filter("is_new").select("file_id", "file_name", "arrived_at"),
        )

    def contents(self) -> DataFrame:
        """Return the latest delivery, delivery count and Silver row statistics for each file name."""
        by_file_name = self.ledger.read().groupBy("file_name")
        files_df = by_file_name.agg(
            *aliased_columns(
                file_id=f"max({_RECENCY_KEY}).file_id", deliveries="count(*)"
            )
        )
        stats_df = (
            self.silver.read()
            .groupBy("file_id")
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    total_faults="sum(fault_detected)",
                    latest_reading="max(timestamp)",
                )
            )
        )
        return files_df.join(stats_df, "file_id", "left").selectExpr(
            *files_df.columns,
            "coalesce(row_count, 0) AS row_count",
            "total_faults",
            "latest_reading",
        )


def _build_silver_rows(deliveries_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Build Silver rows for the given deliveries. Filtering on their file ID range prunes the archive scan."""
    min_file_id, max_file_id = (
        deliveries_df.selectExpr("min(file_id)", "max(file_id)").fillna(0).collect()[0]
    )
    candidates_df = filter_lines_by_file_range(lines_df, min_file_id, max_file_id)
    return to_silver(
        parse_lines(
            salted_join(candidates_df, deliveries_df, ["file_id"]),
            *deliveries_df.columns,
        )
    )


def _find_affected_deliveries(manifest_df: DataFrame) -> DataFrame:
    """Return new deliveries and those they supersede. ``holds_rows`` flags the latest delivery of a file."""
    replacements_df = (
        manifest_df.groupBy("file_name")
        .agg(
            *aliased_columns(
                winner=f"max({_RECENCY_KEY})",
                holder=f"max({_RECENCY_KEY}) FILTER (WHERE NOT is_new)",
            )
        )
        .filter("winner IS DISTINCT FROM holder")
        .selectExpr(
            "file_name",
            "stack(2, winner, true, holder, false) AS (delivery, holds_rows)",
            "false AS is_new",
        )
        .filter("delivery IS NOT NULL")
    )
    return (
        replacements_df.union(
            manifest_df.filter("is_new").selectExpr(
                "file_name", _RECENCY_KEY, "false", "is_new"
            )
        )
        .groupBy("file_name", "delivery")
        .agg(
            *aliased_columns(holds_rows="bool_or(holds_rows)", is_new="bool_or(is_new)")
        )
        .selectExpr(
            "* EXCEPT (delivery)",
            "delivery.*",
            "date(delivery.arrived_at) AS arrival_day",
        )
    )
