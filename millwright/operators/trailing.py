"""Exact trailing-window aggregates for each timestamp, at a constant cost per row.

Spark's sliding frame re-aggregates the whole window for every row, in one task per key. This module
splits time into slices and builds each window from three parts: the start of the current slice,
the full slices before it, and the end of the slice one window span earlier. The first and last
are expanding frames within one key and slice; the middle needs only one row per slice.

Slices are shuffled in blocks, each with a copy of the preceding span, so all three parts are local to a task.
Hot keys use single-slice blocks, which receive the slice one span earlier and a precomputed middle part.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions import spread
from millwright.functions.clock import DAY, MINUTE, epoch_micros, to_micros
from millwright.functions.numeric import floor_div
from millwright.functions.sql import with_pushdown_barrier, aliased_columns, present
from millwright.operators.skew import get_shuffle_partitions, estimate_partition_count
from millwright.operators.timeline import TimeSlices, plan_time_slices, measure_key_skew
from millwright.sources.workspace import checkpoint_rows

# Each slice merges all slices in its span, so the cost is quadratic in the number of slices.
_MIN_SLICE_WIDTH = 10 * MINUTE

# One span per block is shuffled twice. Longer blocks would produce more hot keys.
_SPANS_PER_BLOCK = 8


class MergeableSummary(Protocol):
    """A mergeable partial aggregate stored in a struct. Null represents an empty set of rows."""

    def of_group(self) -> str:
        """Return the SQL aggregate expression that summarizes a group of input rows."""

    def merged(self, left: str, right: str) -> str:
        """Return the SQL expression that merges two summaries."""

    def running(self, df: DataFrame, column: str, window: str, frame: str) -> DataFrame:
        """Replace a summary column with its running aggregate over a frame starting at the window's first row."""


@dataclass(frozen=True)
class OccurrenceSummary:
    """The non-null count (``n``) and earliest value (``first_at``) of a timestamp column."""

    time: str

    def of_group(self) -> str:
        return self._struct(f"count({self.time})", f"min({self.time})")

    def merged(self, left: str, right: str) -> str:
        return self._struct(
            f"coalesce({left}.n, 0) + coalesce({right}.n, 0)",
            f"least({left}.first_at, {right}.first_at)",
        )

    def running(self, df: DataFrame, column: str, window: str, frame: str) -> DataFrame:
        over = f"OVER ({window} {frame})"
        running_expr = self._struct(
            f"sum({column}.n) {over}", f"min({column}.first_at) {over}"
        )
        return df.withColumn(column, F.expr(running_expr))

    @staticmethod
    def _struct(n: str, first_at: str) -> str:
        return f"IF({n} > 0, named_struct('n', {n}, 'first_at', {first_at}), NULL)"


@dataclass(frozen=True)
class SpreadSummary:
    """The count, mean and sum of squared deviations of a non-null measure. See ``functions.spread``."""

    measure: str

    def of_group(self) -> str:
        return spread.aggregate_moments(self.measure)

    def merged(self, left: str, right: str) -> str:
        return spread.merged(left, right)

    def running(self, df: DataFrame, column: str, window: str, frame: str) -> DataFrame:
        # Center the sums on the window's first value, which is in every frame, to avoid catastrophic cancellation.
        origin_expr = f"first({column}.mean) IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING) AS origin"
        offset_expr = f"({column}.mean - origin)"
        over = f"OVER ({window} {frame})"
        sums_df = df.selectExpr("*", origin_expr).selectExpr(
            "*",
            f"sum({column}.n) {over} AS s0",
            f"sum({column}.n * {offset_expr}) {over} AS s1",
            f"sum({column}.m2 + {column}.n * {offset_expr} * {offset_expr}) {over} AS s2",
        )
        running_expr = spread.spread(
            "s0", "origin + s1 / s0", "greatest(s2 - s1 * s1 / s0, 0)"
        )
        return sums_df.withColumn(
            column, F.expr(f"IF(s0 > 0, {running_expr}, NULL)")
        ).drop("origin", "s0", "s1", "s2")


def aggregate_by_timestamp(
    df: DataFrame, key: str, summary: MergeableSummary, **aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` and the summary (``part``) by key and ``reading_time``, which must not be null.

    This is the only scan of the input. ``trailing`` reads everything it needs from the checkpointed result.
    """
    return checkpoint_rows(
        df.groupBy(key, "reading_time").agg(
            *aliased_columns(aggregates, part=summary.of_group())
        )
    )


def trailing(
    df: DataFrame,
    key: str,
    summary: MergeableSummary,
    span: timedelta,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Replace ``part`` in the output of ``aggregate_by_timestamp`` with ``recent``, the trailing-window summary.

    The window includes its start and excludes the current timestamp. ``span`` must be a multiple of ``slice_width``.
    """
    if span < slice_width or span % slice_width:
        raise ValueError(
            f"A span of {span} is not a whole number of slices of {slice_width}"
        )
    agg_columns = [
        column for column in df.columns if column not in (key, "reading_time", "part")
    ]
    df = df.filter(present(key, "reading_time"))
    skew = measure_key_skew(
        TimeSlices(span * _SPANS_PER_BLOCK).assign(df), key, "slice"
    )
    slices = plan_time_slices(df.filter(skew.busy), key, slice_width, _MIN_SLICE_WIDTH)
    span_slices = span // slices.width

    # A block is indexed by its first slice. Each row goes to its own block and the one where it leaves the window.
    current_block, expiry_block = (
        f"IF({skew.busy}, {index}, {floor_div(index, span_slices * _SPANS_PER_BLOCK)} * {span_slices * _SPANS_PER_BLOCK})"
        for index in ("slice", f"slice + {span_slices}")
    )
    sliced_df = slices.assign(df)
    middle_df = _summarize_preceding_slices(
        sliced_df.filter(skew.busy), key, summary, span_slices - 1
    ).selectExpr("*", "slice AS block")
    replicated_df = sliced_df.selectExpr(
        "*", f"explode(array_distinct(array({current_block}, {expiry_block}))) AS block"
    )
    blocks_df = _repartition_by_block(
        replicated_df.unionByName(middle_df, allowMissingColumns=True),
        key,
        2 * skew.rows,
    )

    # Emit each row at its own timestamp and again one span later, when it is about to leave the window.
    events_df = (
        blocks_df.selectExpr("*", f"{epoch_micros('reading_time')} AS tick")
        .selectExpr("*", "explode(array(false, true)) AS expiring")
        .filter(f"IF(expiring, block = {expiry_block}, slice + {span_slices} > block)")
        .selectExpr(
            key,
            "block",
            f"IF(expiring, slice + {span_slices}, slice) AS slice",
            f"IF(expiring, tick + {to_micros(span)}, tick) AS tick",
            "IF(expiring, part, NULL) AS oldest",
            "middle",
            *(
                f"IF(expiring, NULL, {column}) AS {column}"
                for column in ("reading_time", "part", *agg_columns)
            ),
        )
    )
    return (
        _summarize_span_parts(events_df, key, summary, span_slices - 1)
        .filter(f"reading_time IS NOT NULL AND block = {current_block}")
        .selectExpr(
            "*", f"{with_pushdown_barrier(summary.merged('oldest', 'middle'))} AS older"
        )
        .selectExpr(
            key,
            "reading_time",
            *agg_columns,
            f"{with_pushdown_barrier(summary.merged('older', 'newest'))} AS recent",
        )
    )


def _repartition_by_block(df: DataFrame, key: str, sort_row_count: int) -> DataFrame:
    """Repartition by key and block, scaling the partition count to the number of rows to sort."""
    if num_partitions := estimate_partition_count(df.sparkSession, sort_row_count):
        return df.repartition(
            max(num_partitions, get_shuffle_partitions(df.sparkSession)), key, "block"
        )
    return df.repartition(key, "block")


def _summarize_span_parts(
    df: DataFrame, key: str, summary: MergeableSummary, num_slices: int
) -> DataFrame:
    """Summarize the ``oldest``, ``middle`` and ``newest`` parts of each row's trailing window, within its block."""
    partition_spec = f"PARTITION BY {key}, block, slice"
    window = f"{partition_spec} ORDER BY tick"
    df = summary.running(
        df,
        "oldest",
        f"{window} DESC, reading_time NULLS FIRST",
        "ROWS UNBOUNDED PRECEDING",
    )
    df = df.filter("reading_time IS NOT NULL OR middle IS NOT NULL")
    # A slice's last row holds its total. Compute the middle part once on that row and propagate it to the others.
    total_expr = "IF(is_last, part, NULL)"
    middle_expr = _merge_preceding_slices_expr(
        total_expr, dict(df.dtypes)["part"], f"{key}, block", summary, num_slices
    )
    return (
        summary.running(df, "part", window, "ROWS UNBOUNDED PRECEDING")
        .selectExpr(
            "*",
            f"lag(part) OVER ({window}) AS newest",
            f"lead(tick) OVER ({window}) IS NULL AS is_last",
        )
        .withColumn("middle", F.expr(f"IF(is_last, {middle_expr}, middle)"))
        .withColumn(
            "middle", F.expr(f"first(middle) IGNORE NULLS OVER ({partition_spec})")
        )
    )


def _summarize_preceding_slices(
    sliced_df: DataFrame, key: str, summary: MergeableSummary, num_slices: int
) -> DataFrame:
    """Compute ``middle``, the summary of the preceding ``num_slices`` slices, for each key and slice."""
    window = f"PARTITION BY {key}, slice ORDER BY reading_time"
    running_df = summary.running(sliced_df, "part", window, "ROWS UNBOUNDED PRECEDING")
    totals_df = running_df.groupBy(key, "slice").agg(
        *aliased_columns(part="max_by(part, reading_time)")
    )
    middle_expr = _merge_preceding_slices_expr(
        "part", dict(totals_df.dtypes)["part"], key, summary, num_slices
    )
    return totals_df.selectExpr(key, "slice", f"{middle_expr} AS middle")


def _merge_preceding_slices_expr(
    total_expr: str,
    sql_type: str,
    partition_by: str,
    summary: MergeableSummary,
    num_slices: int,
) -> str:
    """Build a window expression merging the previous ``num_slices`` slices. One row per slice holds ``total_expr``."""
    null_expr = f"CAST(NULL AS {sql_type})"
    over = f"OVER (PARTITION BY {partition_by} ORDER BY slice RANGE BETWEEN {num_slices} PRECEDING AND 1 PRECEDING)"
    partials_expr = (
        f"collect_list({total_expr}) {over}" if num_slices else f"array({null_expr})"
    )
    return (
        f"aggregate({partials_expr}, {null_expr}, (a, b) -> {summary.merged('a', 'b')})"
    )
