"""Data quality rules and a label leakage check for the maintenance trigger."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwright.functions.naming import normalize_label
from millwright.functions.sql import literal, aliased_columns, present
from millwright.operators.profiling import fill_missing_fields, aggregate_by_field_value
from millwright.record import (
    READING_KEY,
    CATEGORY_COLUMNS,
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
)


class QualityError(ValueError):
    """Raised when the input is empty or a rule's failure rate exceeds the tolerance."""


class RowRule(NamedTuple):
    """A row-level rule that checks rows matching ``applies`` and rejects those that also match ``fails``."""

    name: str
    field: str
    applies: str
    fails: str


STANDARD_RULES = (
    *(RowRule("not_null", key, "true", f"{key} IS NULL") for key in KEY_COLUMNS),
    RowRule(
        "not_in_future",
        "last_maintenance_date",
        present("last_maintenance_date", "reading_time"),
        "last_maintenance_date > date(reading_time)",
    ),
)


def range_rules(limits: DataFrame) -> list[RowRule]:
    """Build an ``in_range`` rule for each numeric field in the limits table. A null limit means unbounded."""
    numeric_limits = limits.filter(
        f"measure_name IN ({', '.join(map(literal, NUMERIC_COLUMNS))})"
    )
    rules = []
    for field, low, high in numeric_limits.select(
        "measure_name", "low_limit", "high_limit"
    ).collect():
        out_of_range = [
            f"{field} {op} double('{limit}')"
            for op, limit in (("<", low), (">", high))
            if limit is not None
        ]
        rules.append(
            RowRule(
                "in_range",
                field,
                present(field),
                " OR ".join([f"isnan({field})", *out_of_range]),
            )
        )
    return rules


def check_rows(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count the checked and failed rows for every rule in one scan."""
    result_structs = ", ".join(
        f"""struct({literal(rule.name)} AS rule_name, {literal(rule.field)} AS field_name,
                   count_if({rule.applies}) AS checked_rows,
                   count_if(({rule.applies}) AND ({rule.fails})) AS failed_rows)"""
        for rule in rules
    )
    return rows.selectExpr(f"inline(array({result_structs}))")


def check_unique_sensor_time(readings: DataFrame) -> DataFrame:
    """Check uniqueness by sensor and timestamp, counting all but one reading per key as failed."""
    key_counts = readings.filter(present(*READING_KEY)).groupBy(*READING_KEY).count()
    return key_counts.selectExpr(
        "'one_per_time' AS rule_name",
        "'sensor_id' AS field_name",
        "coalesce(sum(count), 0) AS checked_rows",
        "coalesce(sum(count - 1), 0) AS failed_rows",
    )


def rule_report(
    readings: DataFrame,
    limits: DataFrame | None = None,
    extra_rules: Sequence[RowRule] = (),
) -> DataFrame:
    """Evaluate completeness, range, date and uniqueness rules, returning one row per rule with a ``passed`` flag."""
    limit_rules = [] if limits is None else range_rules(limits)
    results = check_rows(readings, [*STANDARD_RULES, *limit_rules, *extra_rules])
    return results.union(check_unique_sensor_time(readings)).selectExpr(
        "*", "failed_rows = 0 AS passed"
    )


def enforce_quality(report: DataFrame, tolerance: float = 0) -> None:
    """Raise QualityError if any rule in a ``rule_report`` has a failure rate above ``tolerance``.

    An empty table is also rejected: it violates no rule, but would leave every downstream report empty.
    """
    results = report.filter("checked_rows > 0").collect()
    if not results:
        raise QualityError("There are no rows to check")
    violations = [
        f"{result.rule_name} on {result.field_name} ({result.failed_rows} of {result.checked_rows})"
        for result in results
        if result.failed_rows / result.checked_rows > tolerance
    ]
    if violations:
        raise QualityError(
            f"More than {tolerance:.2%} of the rows failed: {'; '.join(sorted(violations))}"
        )


def _weighted_entropy(positives: str, negatives: str) -> str:
    """Build a SQL expression for binary entropy multiplied by the row count."""
    return " + ".join(
        f"IF({n} > 0, {n} * log2(({positives} + {negatives}) / {n}), 0)"
        for n in (positives, negatives)
    )


def check_label_leakage(
    readings: DataFrame,
    fields: Sequence[str] = CATEGORY_COLUMNS,
    label: str = "predictive_maintenance_trigger",
) -> DataFrame:
    """Compute each field's mutual information with a 0/1 label, and count rows whose value occurs only with 1.

    Mutual information is the label's entropy minus its conditional entropy given the field, so two
    aggregations suffice and no totals need to be joined back.
    """
    labelled = readings.filter(f"{label} IN (0, 1)")
    label_counts = aggregate_by_field_value(
        labelled, fields, ones=f"count_if({label} = 1)", zeros=f"count_if({label} = 0)"
    )
    weighted_info_gain = f"{_weighted_entropy('sum(ones)', 'sum(zeros)')} - sum({_weighted_entropy('ones', 'zeros')})"
    leakage_report = label_counts.groupBy("field_name").agg(
        *aliased_columns(
            labelled_rows="sum(ones + zeros)",
            mutual_information_bits=f"greatest({weighted_info_gain}, 0) / sum(ones + zeros)",
            always_trigger_rows="sum(IF(zeros = 0, ones, 0))",
        )
    )
    return fill_missing_fields(
        leakage_report, fields, ["labelled_rows", "always_trigger_rows"]
    )


def label_variants(
    readings: DataFrame, fields: Sequence[str] = ("equipment_id", *CATEGORY_COLUMNS)
) -> DataFrame:
    """Find spellings that differ from a more frequent one only by case, surrounding spaces or Unicode form.

    Summaries compare strings exactly, so each variant splits a group. The result maps every
    ``variant`` to its ``usual_spelling``: the most frequent one, with ties going to the first in byte order.
    """
    label_partition = (
        f"PARTITION BY field_name, collate({normalize_label('field_value')}, 'UNICODE')"
    )
    return (
        aggregate_by_field_value(readings, fields)
        .selectExpr(
            "*",
            f"min(struct(-count, field_value, count)) OVER ({label_partition}) AS usual",
        )
        .filter("field_value != usual.field_value")
        .selectExpr(
            "field_name",
            "field_value AS variant",
            "count AS variant_rows",
            "usual.field_value AS usual_spelling",
            "usual.count AS usual_rows",
        )
    )


def arrival_completeness(readings: DataFrame) -> DataFrame:
    """Return arrival counts and cumulative completeness by reading day and days late.

    This shows how long late-arriving data keeps changing daily totals, and so how far back a load must reprocess.
    Readings that arrived before their reading day count as on time.
    """
    group_columns = aliased_columns(
        reading_day="date(reading_time)",
        days_late="greatest(datediff(date(arrived_at), date(reading_time)), 0)",
    )
    arrivals = (
        readings.filter(present("reading_time"))
        .groupBy(*group_columns)
        .agg(*aliased_columns(arrived_rows="count(*)"))
    )
    day_partition = "PARTITION BY reading_day"
    completeness = f"sum(arrived_rows) OVER ({day_partition} ORDER BY days_late) / sum(arrived_rows) OVER ({day_partition})"
    return arrivals.selectExpr("*", f"{completeness} AS complete_share")
