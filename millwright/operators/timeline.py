"""Window operations ordered by ``reading_time`` and partitioned by key and time slice.

Partitioning by key alone would put a hot key's entire history into one task. Instead, each window
covers one key and one slice, and only one or two boundary rows per slice go on to a second step that
merges across slices. Results do not depend on the slicing, so ``plan_time_slices`` can use narrower
slices for a key whose daily volume is too large for one task. Keys and timestamps must not be null.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import DAY, HOUR, MINUTE, time_bucket_index
from millwright.functions.sql import aliased_columns, present
from millwright.operators.skew import estimate_partition_count
from millwright.sources.workspace import checkpoint_rows

# One task can sort this many timestamps in a few seconds.
MAX_SLICE_MOMENTS = 1_000_000

# Hash partitioning only balances tasks when each one holds many groups.
_GROUPS_PER_TASK = 50

# With more hot keys than this, every key is treated as hot.
MAX_NAMED_KEYS = 1000

# One-minute slices split six weeks of one key into 60,000 slices.
_NARROWER_WIDTHS = (HOUR, 10 * MINUTE, MINUTE)


@dataclass(frozen=True)
class TimeSlices:
    """A time bucketing scheme with slices of ``width`` for rows matching the hot-key predicate ``busy``.

    Other rows get slices ``stretch`` times as wide, each indexed by the first narrow slice it covers.
    For large tables, ``tasks`` is the number of partitions to distribute the slices across.
    """

    width: timedelta
    busy: str = "true"
    stretch: int = 1
    tasks: int | None = None

    def assign(self, rows: DataFrame, time: str = "reading_time") -> DataFrame:
        """Add a ``slice`` column with the index of the slice containing each row's timestamp."""
        index_expr = time_bucket_index(time, self.width)
        if self.stretch > 1:
            index_expr = f"IF({self.busy}, {index_expr}, {time_bucket_index(time, self.width * self.stretch)} * {self.stretch})"
        return rows.selectExpr("*", f"{index_expr} AS slice")

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by key and slice. Larger tables get more partitions rather than larger ones."""
        return (
            rows.repartition(self.tasks, key, "slice")
            if self.tasks
            else rows.repartition(key, "slice")
        )


def plan_time_slices(
    readings: DataFrame,
    key: str,
    widest: timedelta = DAY,
    narrowest: timedelta = MINUTE,
) -> TimeSlices:
    """Plan slices of width ``widest``, narrowed for keys with over roughly ``MAX_SLICE_MOMENTS`` timestamps in one.

    A small table needs only a row count. A large one requires a two-column scan for each width tried.
    """
    row_count = readings.count()
    slices = TimeSlices(
        widest, tasks=estimate_partition_count(readings.sparkSession, row_count)
    )
    if row_count <= MAX_SLICE_MOMENTS:
        return slices
    valid_df = readings.filter(present(key, "reading_time"))
    for width in _NARROWER_WIDTHS:
        if narrowest <= width < slices.width and not widest % width:
            hot_key_predicate = _find_hot_key_predicate(
                slices.assign(valid_df.filter(slices.busy)), key
            )
            if hot_key_predicate is None:
                break
            slices = TimeSlices(width, hot_key_predicate, widest // width, slices.tasks)
    return slices


def _find_hot_key_predicate(sliced_df: DataFrame, key: str) -> str | None:
    """Return a predicate matching every key with an oversized slice, or None if there are no such keys."""
    sizes_df = sliced_df.groupBy(key, "slice").agg(
        *aliased_columns(moments="approx_count_distinct(reading_time, 0.2)")
    )
    return _build_key_predicate(sizes_df.filter(f"moments > {MAX_SLICE_MOMENTS}"), key)


def _build_key_predicate(rows: DataFrame, key: str) -> str | None:
    """Build a bounded-length predicate matching every key in ``rows``, or return None if it is empty."""
    key_hashes = [
        f"{row[0]}L"
        for row in rows.selectExpr(f"xxhash64({key})")
        .distinct()
        .take(MAX_NAMED_KEYS + 1)
    ]
    if not key_hashes:
        return None
    return (
        f"xxhash64({key}) IN ({', '.join(key_hashes)})"
        if len(key_hashes) <= MAX_NAMED_KEYS
        else "true"
    )


@dataclass(frozen=True)
class KeySkew:
    """Skew statistics: total row count (``rows``), hot-key predicate (``busy``) and matching row count."""

    rows: int
    busy: str
    busy_rows: int


def measure_key_skew(rows: DataFrame, key: str, *group_columns: str) -> KeySkew:
    """Detect hot keys in one scan, using row counts per key and any additional ``group_columns``."""
    sizes_df = checkpoint_rows(rows.groupBy(key, *group_columns).count())
    predicate = (
        _build_key_predicate(
            sizes_df.filter(f"count > {MAX_SLICE_MOMENTS // _GROUPS_PER_TASK}"), key
        )
        or "false"
    )
    row_count, hot_row_count = sizes_df.selectExpr(
        "sum(count)", f"sum(IF({predicate}, count, 0))"
    ).first()
    return KeySkew(row_count or 0, predicate, hot_row_count or 0)


def find_state_runs(
    moments: DataFrame, key: str, state_column: str, slices: TimeSlices
) -> DataFrame:
    """Return one row per maximal run of the same state (gaps and islands), given one row per key and timestamp.

    Each run has its first and last timestamps (``started_at``, ``last_at``), its timestamp count
    (``moments``), and ``ended_at``: the start of the key's next run, or null.
    """
    segments_df = slices.assign(moments).selectExpr(
        key,
        "slice",
        state_column,
        "reading_time AS started_at",
        "reading_time AS last_at",
        "1L AS moments",
        "CAST(NULL AS timestamp_ntz) AS ended_at",
    )
    runs_df = _merge_adjacent_runs(slices.deal(segments_df, key), key, state_column)
    # Only a slice's first and last runs can cross its boundaries. Move them to the key's null slice to merge them.
    regrouped_df = runs_df.withColumn(
        "slice", F.expr("IF(run_no > 1 AND ended_at IS NOT NULL, slice, NULL)")
    )
    return _merge_adjacent_runs(
        slices.deal(regrouped_df.drop("run_no"), key), key, state_column
    ).drop("slice", "run_no")


def _merge_adjacent_runs(
    segments_df: DataFrame, key: str, state_column: str
) -> DataFrame:
    """Merge each segment into the previous one if that has the same state and has not ended."""
    over = f"OVER (PARTITION BY {key}, slice ORDER BY started_at)"
    return (
        segments_df.selectExpr(
            "*",
            f"lag({state_column}) {over} IS DISTINCT FROM {state_column} OR lag(ended_at) {over} IS NOT NULL AS opens_run",
            f"coalesce(ended_at, lead(started_at) {over}) AS next_at",
        )
        .selectExpr("*", f"count_if(opens_run) {over} AS run_no")
        .groupBy(key, "slice", "run_no", state_column)
        .agg(
            *aliased_columns(
                started_at="min(started_at)",
                last_at="max(last_at)",
                moments="sum(moments)",
                ended_at="max_by(next_at, started_at)",
            )
        )
    )


def intervals(moments: DataFrame, key: str, slices: TimeSlices) -> DataFrame:
    """Return each key's consecutive timestamp pairs: ``started_at``, ``ended_at`` and the starting ``slice``."""
    sliced_df = slices.assign(moments).repartition(key, "slice")
    within_slice_df = sliced_df.selectExpr(
        key,
        "slice",
        "reading_time AS started_at",
        f"lead(reading_time) OVER (PARTITION BY {key}, slice ORDER BY reading_time) AS ended_at",
    )
    cross_slice_df = (
        sliced_df.groupBy(key, "slice")
        .agg(
            *aliased_columns(
                first_at="min(reading_time)", started_at="max(reading_time)"
            )
        )
        .selectExpr(
            key,
            "slice",
            "started_at",
            f"lead(first_at) OVER (PARTITION BY {key} ORDER BY slice) AS ended_at",
        )
    )
    return within_slice_df.union(cross_slice_df).filter("ended_at IS NOT NULL")
