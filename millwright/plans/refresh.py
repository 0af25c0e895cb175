"""Full refresh of Silver, Gold, the BI exports and the SQL analysis from raw CSV files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.sql import literal
from millwright.operators import dashboard
from millwright.operators.cleaning import to_silver
from millwright.operators.summaries import (
    EQUIPMENT_KEYS,
    FAILURE_KEYS,
    criticality_analysis,
    equipment_summary,
    failure_summary,
)
from millwright.sources.csv_files import read_sensor_csv
from millwright.sources.sinks import export_csv, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputLayout:
    """Paths of the outputs under an output root."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sensor_maintenance"

    @property
    def gold_equipment(self) -> str:
        return f"{self.root}/gold/equipment_summary"

    @property
    def gold_failure(self) -> str:
        return f"{self.root}/gold/failure_summary"

    @property
    def bi_equipment(self) -> str:
        return f"{self.root}/bi/equipment_summary"

    @property
    def bi_failure(self) -> str:
        return f"{self.root}/bi/failure_summary"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def full_refresh(
    spark: SparkSession, input_dir: str, output_root: str, **csv_options
) -> dict[str, DataFrame]:
    """Overwrite every output under ``output_root`` and return the stored outputs by name.

    The CSV text is parsed once. Gold reads only the columns it needs from the stored Silver table,
    and the exports read the stored Gold tables. Every step overwrites its folder, so an interrupted
    job can be rerun. Use ``plans.releases`` if readers must never see a partial refresh.
    """
    layout = OutputLayout(output_root)
    log.info("Writing Silver from %s to %s", input_dir, layout.silver)
    silver = replace_table(
        to_silver(read_sensor_csv(spark, input_dir, **csv_options)), layout.silver
    )
    log.info("Writing Gold and the BI exports under %s", output_root)
    equipment = replace_table(equipment_summary(silver), layout.gold_equipment)
    failures = replace_table(failure_summary(silver), layout.gold_failure)
    return {
        "silver": silver,
        "gold_equipment": equipment,
        "bi_equipment": export_csv(equipment, layout.bi_equipment, EQUIPMENT_KEYS),
        "gold_failure": failures,
        "bi_failure": export_csv(failures, layout.bi_failure, FAILURE_KEYS),
        "criticality_analysis": criticality_analysis(silver),
    }


def refresh_dashboard(
    gold_equipment: DataFrame, gold_failure: DataFrame, path: str
) -> DataFrame:
    """Overwrite all card and chart metrics using only the Gold tables, and return the stored table."""
    return replace_table(dashboard.figures(gold_equipment, gold_failure), path)


def reconcile(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per output. In a consistent refresh, all totals but ``row_count`` match."""
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, df) for name, df in outputs.items()),
    )


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    if "total_faults" in rows.columns:
        observations = (
            "total_observations"
            if "total_observations" in rows.columns
            else "total_records"
        )
        faults = "total_faults"
        triggers = "maintenance_triggers"
    else:
        observations = "1"
        faults = "fault_detected"
        triggers = "predictive_maintenance_trigger"
    return rows.selectExpr(
        f"{literal(name)} AS output_name",
        "count(*) AS row_count",
        f"coalesce(sum({observations}), 0) AS observations",
        f"sum({faults}) AS total_faults",
        f"sum({triggers}) AS maintenance_triggers",
    )
