"""Helpers for building SQL identifiers, literals and column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an identifier, so it can contain spaces, dots or other symbols."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def aliased_columns(
    exprs: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Return one column per SQL expression, aliased by its key, for ``select`` or ``agg``."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(exprs or {}), **named_exprs}.items()
    ]


def with_pushdown_barrier(expr: str) -> str:
    """Wrap an expression so Catalyst won't inline it into downstream filters. Use at most once per ``select``."""
    return f"explode_outer(array({expr}))"


def present(*columns: str) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(map(quoted, columns))})"
