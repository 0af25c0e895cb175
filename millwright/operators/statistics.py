"""Statistics on measures: fault rates by temperature band, correlations and distribution drift."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import week_start
from millwright.functions.numeric import all_finite, finite_or_null
from millwright.functions.sql import literal, aliased_columns, present
from millwright.operators.profiling import aggregate_by_field_value
from millwright.operators.skew import with_running_totals, with_range_slices
from millwright.record import MEASURE_COLUMNS
from millwright.sources.workspace import checkpoint_rows

_MAX_BROADCAST_PATTERNS = 2**14


def summarize_temperature_bands(readings: DataFrame, band_width: int = 5) -> DataFrame:
    """Count faults and triggers by criticality and band of temperature rise above ambient."""
    temp_rise = "(bigint(temperature_c) - ambient_temperature_c)"
    return (
        readings.groupBy(
            "equipment_criticality",
            *aliased_columns(band_c=f"{temp_rise} - pmod({temp_rise}, {band_width})"),
        )
        .agg(
            *aliased_columns(
                observations="count(*)",
                fault_rows="count_if(fault_detected = 1)",
                trigger_rows="count_if(predictive_maintenance_trigger = 1)",
            )
        )
        .selectExpr("*", "fault_rows / observations AS fault_share")
    )


def compute_correlations(
    readings: DataFrame, fields: Sequence[str] = (*MEASURE_COLUMNS, "fault_detected")
) -> DataFrame:
    """Compute the Pearson correlation of each pair of fields, over the rows where both are finite.

    Rows are aggregated once per null pattern. Each pair's statistics are then pooled from the
    patterns where both fields are present, which avoids replicating input rows per pair.
    """
    pairs = list(combinations(fields, 2))
    stack_args = ", ".join(
        f"{literal(a)}, {literal(b)}, {a}, {b}, {a}_{a}, {b}_{b}, {a}_{b}"
        for a, b in pairs
    )

    def mean_offset_expr(side: str) -> str:
        """Build SQL for the difference between a pattern's mean and the pair's pooled mean."""
        pair_window = "OVER (PARTITION BY field_a, field_b)"
        return f"{side}.mean - sum(n * {side}.mean) {pair_window} / sum(n) {pair_window} AS offset_{side}"

    def comoment_expr(left: str, right: str) -> str:
        """Build SQL for the pooled co-moment: the sum of the within-pattern and between-pattern terms."""
        return f"sum({left}{right} + n * offset_{left} * offset_{right})"

    def has_variance(side: str) -> str:
        """Build a predicate for a non-constant field, using min and max because the mean has rounding error."""
        return f"min({side}.low) FILTER (WHERE n > 0) < max({side}.high) FILTER (WHERE n > 0)"

    coefficient = f"try_divide({comoment_expr('a', 'b')}, sqrt({comoment_expr('a', 'a')}) * sqrt({comoment_expr('b', 'b')}))"
    return (
        _compute_moments_by_pattern(readings, fields)
        .selectExpr(
            "readings",
            f"stack({len(pairs)}, {stack_args}) AS (field_a, field_b, a, b, aa, bb, ab)",
        )
        .selectExpr("*", "IF(ab IS NULL, NULL, readings) AS n")
        .selectExpr("*", mean_offset_expr("a"), mean_offset_expr("b"))
        .groupBy("field_a", "field_b")
        .agg(
            *aliased_columns(
                pair_rows="coalesce(sum(n), 0)",
                r=f"IF({has_variance('a')} AND {has_variance('b')}, {coefficient}, NULL)",
            )
        )
        .selectExpr("* EXCEPT (r)", "IF(abs(r) > 1, signum(r), r) AS correlation")
    )


def _compute_moments_by_pattern(
    readings: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute each field's mean, min and max, and the pairwise co-moments, per null pattern.

    Two scans with plain sums are several times faster than one with a running covariance per pair.
    """
    null_bitmask = " + ".join(
        f"IF({field} IS NULL, {1 << index}L, 0)" for index, field in enumerate(fields)
    )
    values = readings.select(
        *aliased_columns(
            {field: finite_or_null(f"double({field})") for field in fields}
        )
    )
    # An all-null row contributes to no pair, but ensures every pair has an output row even for an empty table.
    null_row = readings.sparkSession.range(1, numPartitions=1).selectExpr(
        *("NULL" for _ in fields)
    )
    values = values.union(null_row).selectExpr(
        f"{null_bitmask} AS pattern", *(f"{field} AS own_{field}" for field in fields)
    )

    pattern_stats = values.groupBy("pattern").agg(
        *aliased_columns(
            {
                f: f"struct(avg(own_{f}) AS mean, min(own_{f}) AS low, max(own_{f}) AS high)"
                for f in fields
            }
        )
    )
    if 2 ** len(fields) <= _MAX_BROADCAST_PATTERNS:
        pattern_stats = F.broadcast(checkpoint_rows(pattern_stats))
    comoment_exprs = {
        f"{a}_{b}": f"sum((own_{a} - {a}.mean) * (own_{b} - {b}.mean))"
        for a, b in combinations_with_replacement(fields, 2)
    }
    comoments = (
        values.join(pattern_stats, "pattern")
        .groupBy("pattern")
        .agg(*aliased_columns(comoment_exprs, readings="count(*)"))
    )
    return comoments.join(pattern_stats, "pattern")


def weekly_drift(
    readings: DataFrame, fields: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive weeks for each field.

    Readings are first aggregated to value counts. The two cumulative distributions are then
    built over range partitions, so high-cardinality fields are still processed in parallel.
    """
    group_keys = ["field_name", "week_start"]
    readings_with_week = readings.filter(present("reading_time")).selectExpr(
        "*", f"{week_start('reading_time')} AS week"
    )
    counts = aggregate_by_field_value(
        readings_with_week, fields, "double", by=["week"]
    ).filter(all_finite("field_value"))
    # Each week's values are compared twice: as the current week, and as the baseline for the next.
    stacked_counts = counts.selectExpr(
        "field_name",
        "field_value",
        "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, now, before)",
    )
    sliced_counts = with_range_slices(stacked_counts, [*group_keys, "field_value"])
    return (
        with_running_totals(
            sliced_counts, group_keys, ["field_value"], now="now", before="before"
        )
        .filter("total_now > 0 AND total_before > 0")
        .groupBy(group_keys)
        .agg(
            *aliased_columns(
                value_count="max(total_now)",
                previous_count="max(total_before)",
                distance="max(abs(running_now / total_now - running_before / total_before))",
            )
        )
    )
