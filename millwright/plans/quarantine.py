"""Strict CSV load: write valid lines to Silver and quarantine the rest with a rejection reason."""

from pyspark.sql import DataFrame

from millwright.operators.cleaning import to_silver
from millwright.operators.csv_checks import PASSES_FAST_PATH, validate_lines
from millwright.plans.refresh import OutputLayout
from millwright.sources.archive import data_lines, parse_lines
from millwright.sources.sinks import replace_table
from millwright.sources.workspace import checkpoint_rows

QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "field_no", "line_text")


def load_with_quarantine(lines: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """Overwrite ``silver`` and ``quarantine`` from numbered lines and return both stored tables.

    Each data line is parsed once and written to exactly one table. Lines that pass the fast-path check go
    straight to Silver. Only the few others are validated field by field and checkpointed for both writes.
    """
    layout = OutputLayout(output_root)
    lines = lines.select("file_id", "line_no", "line_text")
    validated = checkpoint_rows(
        validate_lines(data_lines(lines).filter(f"NOT {PASSES_FAST_PATH}"))
    )
    slow_path_valid = validated.filter("reason IS NULL").drop(*QUARANTINE_COLUMNS)
    accepted = parse_lines(
        lines.filter(PASSES_FAST_PATH), well_formed=True
    ).unionByName(slow_path_valid)
    rejected = validated.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
    return {
        "silver": replace_table(to_silver(accepted), layout.silver),
        "quarantine": replace_table(rejected, layout.quarantine),
    }
