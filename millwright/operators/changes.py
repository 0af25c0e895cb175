"""Resends, corrections, and the differences between two states of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.functions.sql import named, present, quoted, struct_of
from millwright.operators.skew import salted_join
from millwright.record import ADDRESS, RECORD_COLUMNS

_VALUES = [column for column in RECORD_COLUMNS if column not in ADDRESS]


def latest_arrivals(readings: DataFrame) -> DataFrame:
    """One reading per sensor and time: the last to arrive, with the number of ``copies`` there were.

    Readings that arrived together are told apart by their values, so the order of the rows
    never matters. An aggregate picks the winner, so copies are thinned out before the shuffle.
    """
    return (
        readings.filter(present(*ADDRESS))
        .groupBy(*ADDRESS)
        .agg(
            *named(
                winner=f"max({struct_of(['arrived_at', *_VALUES])})", copies="count(*)"
            )
        )
        .select(*ADDRESS, "winner.*", "copies")
        .selectExpr(*RECORD_COLUMNS, "arrived_at", "copies")
    )


def winning_changes(corrections: DataFrame) -> DataFrame:
    """Per sensor and time, the latest upsert or delete, then the one with the greatest id.

    Changes of any other kind, or with a null in their address, are ignored.
    """
    change = struct_of(["changed_at", "change_id", "change_kind", *_VALUES])
    return (
        corrections.filter(
            f"{present(*ADDRESS)} AND change_kind IN ('upsert', 'delete')"
        )
        .groupBy(*ADDRESS)
        .agg(*named(winner=f"max({change})"))
        .select(*ADDRESS, "winner.*")
    )


def apply_changes(readings: DataFrame, winners: DataFrame) -> DataFrame:
    """The readings after ``winning_changes``: all those at a changed address go, and upserts come in.

    The result has the readings' columns, so select the ones you need first.
    """
    untouched = salted_join(readings, winners.select(*ADDRESS), ADDRESS, "left_anti")
    return untouched.union(
        winners.filter("change_kind = 'upsert'").selectExpr(*readings.columns)
    )


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The inserts, updates and deletes (``action``) that turn one keyed table into another.

    Null keys and null values match each other. Rows hold the new values, or nulls for a delete.
    """
    values = struct_of(column for column in new.columns if column not in keys)
    key_columns = [quoted(key) for key in keys]
    sides = old.selectExpr(*key_columns, f"{values} AS old").unionByName(
        new.selectExpr(*key_columns, f"{values} AS new"), allowMissingColumns=True
    )
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action"
    return (
        sides.groupBy(key_columns)
        .agg(*named(old="max(old)", new="max(new)"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(action, *key_columns, "new.*")
    )
