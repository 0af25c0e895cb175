"""Exact table profiling: row counts, nulls, duplicates, cardinality and value counts."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.functions.sql import (
    literal,
    aliased_columns,
    quoted,
    string_array_literal,
)
from millwright.operators.histograms import histograms, moments, quantiles
from millwright.operators.skew import repartition_by_keys, estimate_partition_count
from millwright.record import CATEGORY_COLUMNS, MEASURE_COLUMNS

# Use far more hash buckets than partitions so that rows are distributed evenly.
_NUM_HASH_BUCKETS = 1 << 24

_QUARTILES = (0.25, 0.5, 0.75)
_SUMMARY_SCHEMA = pa.schema(
    {"field_name": pa.string(), "count": pa.int64()}
    | dict.fromkeys(("mean", "stddev", "min", "p25", "p50", "p75", "max"), pa.float64())
)


def aggregate_by_field_value(
    rows: DataFrame,
    fields: Sequence[str],
    as_type: str = "string",
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate several fields by ``field_name`` and ``field_value`` in one scan, defaulting to ``count``.

    Null is treated as a value. Fields are grouped by position, which is cheaper to hash than their name.
    """
    cast_exprs = ", ".join(f"CAST({quoted(field)} AS {as_type})" for field in fields)
    return (
        rows.selectExpr(
            "*",
            f"posexplode_outer(array({cast_exprs})) AS (field_position, field_value)",
        )
        .groupBy("field_position", *by, "field_value")
        .agg(*aliased_columns(aggregates or {"count": "count(*)"}))
        .selectExpr(
            f"{string_array_literal(fields)}[field_position] AS field_name",
            "* EXCEPT (field_position)",
        )
    )


def fill_missing_fields(
    profile: DataFrame, fields: Sequence[str], zero_columns: Sequence[str]
) -> DataFrame:
    """Ensure every field has a row, even for an empty table, with ``zero_columns`` defaulting to 0."""
    field_name_expr = f"explode({string_array_literal(fields)}) AS field_name"
    defaults = profile.sparkSession.range(1, numPartitions=1).selectExpr(
        field_name_expr, *(f"0L AS {column}" for column in zero_columns)
    )
    metrics = {
        column: f"max({quoted(column)})"
        for column in profile.columns
        if column != "field_name"
    }
    return (
        profile.unionByName(defaults, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(*aliased_columns(metrics))
    )


def preview(rows: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. The scan stops once it reaches the limit."""
    return rows.limit(num_rows)


def row_count(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's ``count``."""
    return rows.groupBy().count()


def null_counts(rows: DataFrame) -> DataFrame:
    """Return a single row of null counts per column, in one scan. Empty strings and NaN are not null."""
    return rows.agg(
        *aliased_columns(
            {column: f"count_if({quoted(column)} IS NULL)" for column in rows.columns}
        )
    )


def distinct_records(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's number of occurrences in ``copies``.

    Large tables are hash-partitioned according to their size, which requires a row count and a scan for
    heavily duplicated rows. The hash only determines the partition: rows are compared field by field.
    """
    fields = [quoted(column) for column in rows.columns]
    bucketed = rows.selectExpr(
        "*",
        f"pmod(hash({', '.join(fields)}), {_NUM_HASH_BUCKETS}) AS _lot",
        "1L AS _copies",
    )
    partitioned = repartition_by_keys(
        bucketed,
        ["_lot"],
        estimate_partition_count(rows.sparkSession, rows.count()),
        _merge_duplicates,
    )
    return _merge_duplicates(partitioned).selectExpr(*fields, "_copies AS copies")


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*map(quoted, rows.drop("_copies").columns)).agg(
        *aliased_columns(_copies="sum(_copies)")
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts. Nulls compare as equal."""
    counts = distinct_records(rows).agg(
        *aliased_columns(
            total_rows="coalesce(sum(copies), 0)", distinct_rows="count(*)"
        )
    )
    return counts.selectExpr("*", "total_rows - distinct_rows AS duplicate_rows")


def key_cardinality(rows: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return a single row with the exact distinct count of each key column, counting null as a value.

    ``keys`` maps each output column to the input column that it counts.
    """
    value_counts = aggregate_by_field_value(rows, list(keys.values()))
    return value_counts.agg(
        *aliased_columns(
            {
                name: f"count_if(field_name = {literal(key)})"
                for name, key in keys.items()
            }
        )
    )


def frequencies(rows: DataFrame, *keys: str, sort: bool = True) -> DataFrame:
    """Return the ``count`` of each observed key combination, treating null as a value."""
    columns = [quoted(key) for key in keys]
    counts = rows.groupBy(columns).count()
    return counts.orderBy(columns) if sort else counts


def categorical_distributions(
    rows: DataFrame, fields: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the value counts of several fields as a single sorted table, in one scan."""
    return aggregate_by_field_value(rows, fields).orderBy("field_name", "field_value")


def numeric_summary(
    rows: DataFrame, fields: Sequence[str] = MEASURE_COLUMNS, tolerance: float = 5e-5
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles, one row per field.

    Quartiles are deterministic, observed values with a rank error of at most ``tolerance`` times the count.
    NaN sorts above every number. One scan builds histograms, and a second usually resolves the quartiles.
    """
    field_histograms = histograms(rows, fields)
    quartiles = quantiles(rows, fields, field_histograms, _QUARTILES, tolerance)
    summary = []
    for field, bins in zip(fields, field_histograms):
        order_stats = (
            [
                bins[0].low,
                *(quartiles[field, probability] for probability in _QUARTILES),
                bins[-1].high,
            ]
            if bins
            else []
        )
        summary.append(
            dict(zip(_SUMMARY_SCHEMA.names, [field, *moments(bins), *order_stats]))
        )
    return rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(summary, _SUMMARY_SCHEMA)
    )


def profile_report(rows: DataFrame) -> DataFrame:
    """Return each field's null count, distinct count and top value frequency, with the table's row counts.

    Values are counted over the deduplicated records, weighted by ``copies``. Once ``distinct_records``
    has planned its partitions, all metrics are therefore computed in one pass over the table.
    """
    value_counts = aggregate_by_field_value(
        distinct_records(rows), rows.columns, holders="sum(copies)", records="count(*)"
    )
    metrics = {
        "total_rows": "sum(holders)",
        "distinct_rows": "sum(records)",
        "null_count": "sum(IF(field_value IS NULL, holders, 0))",
        "distinct_values": "count(*)",
        "top_count": "max(IF(field_value IS NULL, 0, holders))",
    }
    return fill_missing_fields(
        value_counts.groupBy("field_name").agg(*aliased_columns(metrics)),
        rows.columns,
        list(metrics),
    )
