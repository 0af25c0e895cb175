"""Load jobs that validate, merge and update stored tables from the landed history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import week_start
from millwright.operators import changes
from millwright.operators.cleaning import with_derived_columns
from millwright.operators.summaries import (
    EQUIPMENT_INPUTS,
    EQUIPMENT_KEYS,
    equipment_summary,
    aggregate_totals,
)
from millwright.plans.corrections import CorrectedReadings
from millwright.plans.daily_silver import (
    DailyLoader,
    compute_partition_totals,
    replace_daily_silver,
)
from millwright.plans.deliveries import DeliveryLoader
from millwright.plans.gold import IncrementalGold, WarehouseCopy
from millwright.plans.quarantine import load_with_quarantine
from millwright.plans.refresh import reconcile
from millwright.plans.releases import Releases
from millwright.queries.common import CUTOFF, split_at_cutoff
from millwright.record import READING_KEY
from millwright.sources import landing
from millwright.sources.day_table import DayTable
from millwright.sources.sinks import replace_table
from millwright.sources.workspace import create_scratch_folder
from millwright.streaming.replay import split_into_batches


def csv_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines into Silver and return the quarantined lines with their rejection reasons."""
    return load_with_quarantine(
        landing.read_csv_lines(spark, data_dir), create_scratch_folder(spark)
    )["quarantine"]


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and reading time, keeping the latest arrival, and write the result."""
    latest = changes.deduplicate_readings(landing.readings(spark, data_dir))
    return replace_table(latest, f"{create_scratch_folder(spark)}/readings")


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by reading day and return each partition's control totals."""
    return compute_partition_totals(
        replace_daily_silver(
            landing.readings(spark, data_dir), f"{create_scratch_folder(spark)}/silver"
        )
    )


def incremental_file_load(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Load deliveries in arrival order over several runs and return a per-file summary of Silver."""
    loader = DeliveryLoader(spark, create_scratch_folder(spark))
    lines = landing.read_csv_lines(spark, data_dir)
    for batch in split_into_batches(
        landing.deliveries(spark, data_dir), "arrived_at", runs
    ):
        loader.load(batch, lines)
    return loader.contents()


def late_rows_backfill(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load rows that arrived before the cutoff, then the rest, and report which days the second load restated."""
    loader = DailyLoader(spark, create_scratch_folder(spark))
    history, new_arrivals = split_at_cutoff(
        landing.readings(spark, data_dir), "arrived_at", cutoff
    )
    loader.load(1, history)
    loader.load(2, new_arrivals)
    return loader.restatements(2)


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings and merge the corrections into them."""
    target = CorrectedReadings(spark, create_scratch_folder(spark))
    target.store(landing.readings(spark, data_dir))
    target.merge(landing.read_corrections(spark, data_dir))
    return target.read()


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the equipment summary once per arrival week and return a snapshot of the groups each run updated."""
    root = create_scratch_folder(spark)
    arrivals = landing.readings(spark, data_dir).selectExpr(
        "*", f"{week_start('arrived_at')} AS week"
    )
    # Pre-aggregate the history in one scan and partition it by week, so each run reads only its own partition.
    weekly_totals = aggregate_totals(arrivals, [*EQUIPMENT_KEYS, "week"])
    staging_table = DayTable(
        spark, f"{root}/arrivals", weekly_totals.schema, day="week"
    )
    gold = IncrementalGold(spark, f"{root}/equipment_summary")
    # Run numbers are derived from each week's Monday. If there is no input, one empty run creates the table.
    for week in sorted(staging_table.days_of(staging_table.replace(weekly_totals))) or [
        date.min
    ]:
        gold.add_totals((week - date.min).days, staging_table.read([week]).drop("week"))
    return gold.history().selectExpr(
        f"DATE '{date.min}' + int(run) AS run_week", "* EXCEPT (run)"
    )


def warehouse_gold_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse copy of the equipment summary, sync it after applying corrections, and return the changes."""
    readings = landing.readings(spark, data_dir).selectExpr(
        *READING_KEY, *EQUIPMENT_INPUTS
    )
    corrected = changes.apply_changes(
        readings, changes.get_latest_changes(landing.read_corrections(spark, data_dir))
    )
    warehouse = WarehouseCopy(spark, create_scratch_folder(spark))
    warehouse.sync(equipment_summary(readings, sort=False))
    return warehouse.sync(equipment_summary(corrected, sort=False))


def refresh_restart(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the control totals readers see when a second release has staged only Silver, and once it is published."""
    silver = with_derived_columns(landing.readings(spark, data_dir))
    history, _ = split_at_cutoff(silver, "arrived_at", cutoff)
    releases = Releases(spark, create_scratch_folder(spark))
    releases.publish(1, history.drop("arrived_at"))
    releases.stage_silver(2, silver.drop("arrived_at"))
    totals_before_restart = reconcile(releases.current()).selectExpr(
        "'stopped' AS phase", "*"
    )
    releases.publish(2, silver.drop("arrived_at"))
    totals_after_restart = reconcile(releases.current()).selectExpr(
        "'restarted' AS phase", "*"
    )
    return totals_before_restart.union(totals_after_restart).drop(
        "maintenance_triggers"
    )
