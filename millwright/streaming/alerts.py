"""Streaming maintenance alerts: fault incidents and trigger-to-fault matching.

Arbitrarily late readings can update either result, so state cannot expire. The output table serves
as the state store: each micro-batch reads only the rows near its time range and commits the changes.
"""

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millwright.functions.clock import DAY, HOUR, interval_literal, time_literal
from millwright.functions.sql import aliased_columns, present
from millwright.operators.cleaning import with_reading_day
from millwright.operators.reliability import EQUIPMENT_TIME_KEY
from millwright.operators.timeline import TimeSlices
from millwright.sources.day_table import DayTable
from millwright.streaming.job import FOLD_EVERY, StreamJob


class FaultIncidents(StreamJob):
    """Sessionizes fault readings into incidents per equipment, splitting where faults are more than ``gap`` apart.

    The table is a changelog of incident versions, partitioned by the date of the last fault. That date never
    decreases, so a batch can prune earlier partitions and still find the latest version of any incident it can extend.
    """

    INPUTS = (*EQUIPMENT_TIME_KEY, "fault_detected", "vibration_ms2")
    _SCHEMA = """equipment_id string, opened_at timestamp_ntz, last_fault_at timestamp_ntz, fault_rows bigint,
                 peak_vibration_ms2 double, deleted boolean, version bigint, last_day date"""

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = 6 * HOUR):
        super().__init__(spark, root)
        self.gap = gap
        self.table = DayTable(
            spark, f"{root}/incidents", self._SCHEMA, "last_day", FOLD_EVERY
        )

    def read(self) -> DataFrame:
        return self._current(self.table.read())

    def stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored incidents that a batch of faults may extend."""
        min_time, max_time = batch_df.selectExpr(
            "min(reading_time)", "max(reading_time)"
        ).collect()[0]
        if min_time is None:
            return self._current(self.table.read([]))
        start = min_time - min(self.gap, min_time - datetime.min)
        end = max_time + min(self.gap, datetime.max - max_time)
        time_filter = f"last_fault_at >= {time_literal(start)} AND opened_at <= {time_literal(end)}"
        gap = interval_literal(self.gap)
        bounds_df = batch_df.groupBy(*aliased_columns(faulty_id="equipment_id")).agg(
            *aliased_columns(
                earliest=f"min(reading_time) - {gap}",
                latest=f"max(reading_time) + {gap}",
            )
        )
        join_condition = F.expr(
            "equipment_id = faulty_id AND last_fault_at >= earliest AND opened_at <= latest"
        )
        return self._current(
            self.table.read_from(start.date())
            .filter(time_filter)
            .join(bounds_df, join_condition, "left_semi")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        faults_df = stream_df.filter(
            f"{present(*EQUIPMENT_TIME_KEY)} AND fault_detected = 1"
        ).select(*EQUIPMENT_TIME_KEY, "vibration_ms2")
        return faults_df.writeStream.foreachBatch(self._revise)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_exprs = f"{batch_id}L AS version", "date(last_fault_at) AS last_day"
        self.table.add_load(
            self._changes(batch_df).selectExpr("*", *metadata_exprs), batch_id
        )

    @staticmethod
    def _current(versions_df: DataFrame) -> DataFrame:
        latest_agg = aliased_columns(
            latest="max_by(struct(last_fault_at, fault_rows, peak_vibration_ms2, deleted), version)"
        )
        incidents_df = (
            versions_df.groupBy("equipment_id", "opened_at")
            .agg(*latest_agg)
            .filter("NOT latest.deleted")
        )
        return incidents_df.select("equipment_id", "opened_at", "latest.*").drop(
            "deleted"
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        # Faults in the same gap-wide slice belong to one incident, so pre-aggregate to a few rows per equipment per day.
        intervals_df = (
            TimeSlices(self.gap)
            .assign(batch_df)
            .groupBy("equipment_id", "slice")
            .agg(
                *aliased_columns(
                    opened_at="min(reading_time)",
                    last_fault_at="max(reading_time)",
                    fault_rows="count(*)",
                    peak_vibration_ms2="max(vibration_ms2)",
                    is_stored="false",
                )
            )
            .drop("slice")
        )
        if self.table.next_load():
            intervals_df = intervals_df.unionByName(
                self.stored_near(batch_df).selectExpr("*", "true AS is_stored")
            )

        window_spec = "PARTITION BY equipment_id ORDER BY opened_at, is_stored"
        previous_end_expr = f"max(last_fault_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        changed_df = (
            intervals_df.selectExpr(
                "*",
                f"opened_at > {previous_end_expr} + {interval_literal(self.gap)} AS after_silence",
            )
            .selectExpr(
                "*", f"count_if(after_silence) OVER ({window_spec}) AS incident"
            )
            .groupBy("equipment_id", "incident")
            .agg(
                *aliased_columns(
                    first_fault_at="min(opened_at)",
                    last_fault_at="max(last_fault_at)",
                    fault_rows="sum(fault_rows)",
                    peak_vibration_ms2="max(peak_vibration_ms2)",
                    stored_openings="collect_list(IF(is_stored, opened_at, NULL))",
                    unchanged="bool_and(is_stored)",
                )
            )
            .filter("NOT unchanged")
        )
        # Emit a tombstone for the old key of any stored incident that now starts earlier or merged into the previous one.
        changelog_df = changed_df.selectExpr(
            "*",
            "explode(array_union(array(first_fault_at), stored_openings)) AS opened_at",
        )
        return changelog_df.selectExpr(
            *intervals_df.drop("is_stored").columns,
            "opened_at != first_fault_at AS deleted",
        )


class TriggerFollowUp(StreamJob):
    """Matches each trigger to its equipment's first fault at or after the trigger time, within ``horizon``.

    The table is a date-partitioned log of all triggers and faults; a fault's ``fault_at`` is its own reading time.
    A match can only move earlier, so each batch appends its updates and reads take the minimum ``fault_at``.
    Each batch scans only the partitions within one horizon of its own dates.
    """

    INPUTS = (*EQUIPMENT_TIME_KEY, "fault_detected", "predictive_maintenance_trigger")
    _SCHEMA = """equipment_id string, reading_time timestamp_ntz, is_trigger boolean, fault_at timestamp_ntz,
                 reading_day date"""

    def __init__(self, spark: SparkSession, root: str, horizon: timedelta = DAY):
        super().__init__(spark, root)
        self.horizon = horizon
        self.table = DayTable(
            spark, f"{root}/triggers_and_faults", self._SCHEMA, fold_every=FOLD_EVERY
        )

    def read(self) -> DataFrame:
        grouped_triggers = (
            self.table.read()
            .filter("is_trigger")
            .groupBy("equipment_id", *aliased_columns(trigger_at="reading_time"))
        )
        return grouped_triggers.agg(
            *aliased_columns(fault_at="min(fault_at)")
        ).selectExpr("*", "fault_at IS NOT NULL AS confirmed")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        filtered_df = stream_df.filter(
            f"{present(*EQUIPMENT_TIME_KEY)} AND (predictive_maintenance_trigger = 1 OR fault_detected = 1)"
        )
        events_df = filtered_df.selectExpr(
            *EQUIPMENT_TIME_KEY,
            "predictive_maintenance_trigger <=> 1 AS is_trigger",
            "IF(fault_detected = 1, reading_time, NULL) AS fault_at",
        )
        return events_df.writeStream.foreachBatch(self._append_revisions)

    def _append_revisions(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._stored_near(batch_df).selectExpr(
            *batch_df.columns, "true AS is_stored"
        )
        events_df = batch_df.selectExpr("*", "false AS is_stored").union(stored_df)
        self.table.add_load(with_reading_day(self._revisions(events_df)), batch_id)

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Return stored events for the batch's equipment within one horizon of its dates, limited to years 1-9999."""
        horizon_days = ceil(self.horizon / DAY)
        join_keys_df = (
            batch_df.selectExpr("equipment_id", "date(reading_time) AS day")
            .distinct()
            .selectExpr(
                "*", f"explode(sequence({-horizon_days}, {horizon_days})) AS days_apart"
            )
            .selectExpr("equipment_id", "day + days_apart AS reading_day")
            .filter("year(reading_day) BETWEEN 1 AND 9999")
        )
        return self.table.read(self.table.days_of(join_keys_df)).join(
            join_keys_df, join_keys_df.columns, "left_semi"
        )

    def _revisions(self, events_df: DataFrame) -> DataFrame:
        aggregated_df = events_df.groupBy(*EQUIPMENT_TIME_KEY).agg(
            *aliased_columns(
                is_trigger="bool_or(is_trigger)",
                is_fault="bool_or(fault_at <=> reading_time)",
                was_trigger="bool_or(is_trigger) FILTER (WHERE is_stored)",
                stored_fault_at="min(fault_at) FILTER (WHERE is_stored)",
            )
        )
        # Slices are one horizon wide, so a fault can confirm triggers in its own slice and the previous one.
        sliced_df = TimeSlices(self.horizon).assign(aggregated_df)
        exploded_df = sliced_df.selectExpr(
            "*",
            "explode(IF(is_fault, array(slice, slice - 1), array(slice))) AS seen_in",
        )
        descending_window = (
            "OVER (PARTITION BY equipment_id, seen_in ORDER BY reading_time DESC)"
        )
        matched_fault_expr = f"IF(next_fault_at <= reading_time + {interval_literal(self.horizon)}, next_fault_at, NULL)"
        return (
            exploded_df.selectExpr(
                "*",
                f"min(IF(is_fault, reading_time, NULL)) {descending_window} AS next_fault_at",
            )
            .filter("seen_in = slice")
            .selectExpr(
                "*", f"least(stored_fault_at, {matched_fault_expr}) AS fault_at"
            )
            .filter(
                "is_trigger IS DISTINCT FROM was_trigger OR fault_at IS DISTINCT FROM stored_fault_at"
            )
            .select(*EQUIPMENT_TIME_KEY, "is_trigger", "fault_at")
        )
