"""SQL expressions for parsing and validating the data loggers' CSV format."""

from collections.abc import Iterable

from millwright.functions.sql import literal

_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Accepted format for each type. A cast alone would also accept padded and partial values.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}

# Stricter patterns that need no further validation: unquoted text, small numbers, and dates valid in every year.
_FAST_PATH_DATE_PATTERN = r"[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    "string": r'[^,"]++',
    "int": r"-?\d{1,9}+",
    "double": r"-?\d++(?:\.\d++)?",
    "date": _FAST_PATH_DATE_PATTERN,
    "timestamp_ntz": _FAST_PATH_DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

# A double-quoted field, which may contain commas and backslash-escaped quotes.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"(?s)\A{pattern}\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def cast_or_null(text: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``, returning null if it is invalid for that type."""
    if sql_type == "string":
        return text
    return f"IF({_matches(text, TYPE_PATTERNS[sql_type])}, try_cast({text} AS {sql_type}), NULL)"


def matches_fast_path(line: str, fields: Iterable[tuple[str, bool]]) -> str:
    """Build a predicate that is true only if the line conforms to ``fields``, given as (type, required) pairs.

    Costs one regex match per line. Lines that don't match may still be valid and need full validation.
    """
    patterns = (
        (
            _FAST_PATH_PATTERNS[sql_type]
            if required
            else f"(?:{_FAST_PATH_PATTERNS[sql_type]})?+"
        )
        for sql_type, required in fields
    )
    return _matches(line, ",".join(patterns))


def split_fields(line: str) -> str:
    """Split a line with any number of fields into an array of unquoted, untrimmed values, null where empty."""
    field_pattern = literal(rf"(?s),({_QUOTED_FIELD}(?=,|\z)|[^,]*)")
    escape_pattern = literal(r'\\(["\\])')
    unquoted = (
        f"regexp_replace(substr(field, 2, length(field) - 2), {escape_pattern}, '$1')"
    )
    return f"""transform(
        regexp_extract_all(concat(',', {line}), {field_pattern}, 1),
        field -> nullif(IF({_matches("field", _QUOTED_FIELD)}, {unquoted}, field), ''))"""
