"""Joins and running totals that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.sql import aliased_columns, quoted
from millwright.sources.workspace import checkpoint_rows

# A key outside the top 1,000 holds less than 0.1% of the rows, and is joined without salting.
_MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so several are needed per task for an even distribution.
_SALTS_PER_TASK = 16

# Enough tasks to saturate a very large cluster, but few enough for one task to merge their sketches.
_MAX_PARTIAL_SKETCHES = 16_000

# A task can group or sort this many readings in a few hundred MB of memory.
ROWS_PER_TASK = 400_000

# Cap the task count to avoid overloading the driver. Beyond this, partitions grow and spill instead.
_MAX_TASKS = 200_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, so that one task can merge all partial sketches."""
    return rows.coalesce(_MAX_PARTIAL_SKETCHES)


def _find_hot_keys(
    rows: DataFrame, key_hash: str, sizes: DataFrame | None, tasks: int
) -> dict[int, int]:
    """Return the number of salts needed per key hash, for keys exceeding half an average partition."""
    top_k = min(2 * tasks, _MAX_HOT_KEYS)
    if sizes is None:
        sketch = f"approx_top_k({key_hash}, {top_k}, {max(4 * top_k, 256)})"
        total, top_keys = (
            coalesce_for_sketches(rows).selectExpr("count(*)", sketch).collect()[0]
        )
    else:
        total = sizes.selectExpr("sum(count)").collect()[0][0]
        top_keys = (
            sizes.selectExpr(key_hash, "count")
            .orderBy("count", ascending=False)
            .take(top_k)
        )
    return {
        key: ceil(count / total * tasks * _SALTS_PER_TASK)
        for key, count in top_keys
        if count * top_k > total
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, salting each hot key in proportion to its row count.

    Hot keys are detected in one fixed-memory pass, without shuffling the rows. Only their ``lookup``
    rows are replicated, once per salt. The salt hashes each row with its input partition ID, so it
    spreads identical rows and is deterministic across task retries. The result matches an unsalted
    join. Select only the required columns first. If the row ``count`` per key is already available,
    pass it as ``sizes`` to skip the detection pass.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides"
        )
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    join_keys = list(keys)
    if hot_keys := _find_hot_keys(
        rows, key_hash, sizes, get_shuffle_partitions(rows.sparkSession)
    ):
        is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        num_salts = f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})[{key_hash}]"
        rows = rows.selectExpr(
            "*",
            f"IF({is_hot}, pmod(hash(spark_partition_id(), *), {num_salts}), 0) AS salt",
        )
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {num_salts} - 1, 0))) AS salt"
        )
        join_keys.append("salt")
    joined = rows.join(lookup, join_keys, how)
    return joined.selectExpr(
        *map(quoted, dict.fromkeys(rows.columns + joined.columns))
    ).drop("salt")


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, or None if the rows fit in one task."""
    if row_count <= ROWS_PER_TASK:
        return None
    return max(
        min(ceil(row_count / ROWS_PER_TASK), _MAX_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int | None,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
) -> DataFrame:
    """Hash-partition rows by ``keys`` into ``tasks`` partitions, for a later groupBy or window on those keys.

    By default, a groupBy holds a whole input split in memory, and then a fixed fraction of the table.
    Hot keys are detected in one pass. If any exist, ``deduplicate`` first runs on salted partitions so that
    duplicates of one row cannot overload a task. It must group by any extra columns, such as the salt.
    """
    if tasks is None:
        return rows
    keys = [quoted(key) for key in keys]
    key_hash = f"xxhash64({', '.join(keys)})"
    if hot_keys := _find_hot_keys(rows, key_hash, None, tasks):
        salt = f"IF({key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)}), spark_partition_id(), 0) AS _salt"
        rows = deduplicate(
            rows.selectExpr("*", salt).repartition(tasks, *keys, "_salt")
        ).drop("_salt")
    return rows.repartition(tasks, *keys)


def with_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized slices, adding the partition ID as ``slice``.

    Range boundaries are sampled from the data, so they adapt to any distribution. They are
    non-deterministic across evaluations, which is why the result is checkpointed.
    """
    return checkpoint_rows(
        rows.repartitionByRange(*order).selectExpr("*", "spark_partition_id() AS slice")
    )


def with_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    divided: str | None = None,
    **amounts: str,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, without sorting a group in one task.

    Requires non-null group keys and a ``slice`` column that is non-decreasing along ``order``.
    Each slice computes a local running sum, offset by the totals of the preceding slices, so only
    one row per slice is shuffled to a group's task. Tied rows share a running total.

    Computing slice totals takes a second pass over the rows. If only groups matching some predicate
    span multiple slices, pass it as ``divided`` to exclude the other groups from that pass.
    """

    def build_window(partition_keys: Sequence[str], clauses: str = "") -> str:
        return f"OVER ({'PARTITION BY ' + ', '.join(partition_keys) if partition_keys else ''} {clauses})"

    slice_keys = [*group_keys, "slice"]
    preceding_window = build_window(
        group_keys, "ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    running_window = build_window(slice_keys, f"ORDER BY {', '.join(order)}")
    offsets = (
        rows.filter(divided or "true")
        .groupBy(slice_keys)
        .agg(
            *aliased_columns(
                {name: f"sum({amount})" for name, amount in amounts.items()}
            )
        )
        .selectExpr(
            *slice_keys,
            *(
                f"coalesce(sum({name}) {preceding_window}, 0) AS before_{name}"
                for name in amounts
            ),
            *(
                f"sum({name}) {build_window(group_keys)} AS total_{name}"
                for name in amounts
            ),
        )
    )
    joined = rows.join(offsets, slice_keys, "left" if divided else "inner")
    if divided:
        defaults = {f"before_{name}": "0" for name in amounts}
        defaults |= {
            f"total_{name}": f"sum({amount}) {build_window(slice_keys)}"
            for name, amount in amounts.items()
        }
        joined = joined.withColumns(
            {
                name: F.expr(f"coalesce({name}, {value})")
                for name, value in defaults.items()
            }
        )
    running_totals = [
        f"before_{name} + sum({amount}) {running_window} AS running_{name}"
        for name, amount in amounts.items()
    ]
    return joined.selectExpr("*", *running_totals).drop(
        "slice", *(f"before_{name}" for name in amounts)
    )
