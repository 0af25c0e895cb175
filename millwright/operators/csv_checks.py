"""Data quality checks for raw CSV text: header validation, type inference and line validation."""

from pyspark.sql import DataFrame

from millwright.functions.csv_text import matches_fast_path, split_fields, cast_or_null
from millwright.functions.naming import standard_name_expr
from millwright.functions.sql import aliased_columns, quoted, string_array_literal
from millwright.operators.skew import with_running_totals
from millwright.record import FIELDS, KEY_COLUMNS, RECORD_COLUMNS, STANDARD_HEADERS

# Predicate for lines that ``validate_lines`` is guaranteed to accept. Most lines match it.
PASSES_FAST_PATH = matches_fast_path(
    "line_text", [(field.type, field.name in KEY_COLUMNS) for field in FIELDS]
)

# Rejection reasons reported by ``validate_lines``.
REJECT_REASONS = ("field_count", "ill_typed", "missing_key")

# Candidate types for inference, narrowest first, each mapped to the types that can hold its values.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "date": ("date", "timestamp"),
    "timestamp": ("timestamp",),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_COMPATIBLE_TYPES)}


def _sql_type(inferred_type: str) -> str:
    return "timestamp_ntz" if inferred_type == "timestamp" else inferred_type


def number_lines(text_df: DataFrame, large: str = "true") -> DataFrame:
    """Number the lines from ``read_text_lines`` and return them in the line archive schema.

    Files matching the ``large`` predicate are numbered per input split, which needs a second scan to count
    each split's lines. Other files are each numbered in a single task.
    """
    sliced_df = text_df.selectExpr("*", f"IF({large}, split, 0) AS slice")
    numbered_df = with_running_totals(
        sliced_df, ["file_id"], ["split", "place"], divided=large, lines="1"
    )
    return numbered_df.selectExpr(
        "file_id", "running_lines - 1 AS line_no", "line_text"
    )


def header_report(headers: DataFrame) -> DataFrame:
    """Return one row per header field, with its standard name and flags for correct position and name collision.

    Fields are mapped by position, so a misplaced header means values end up in the wrong column.
    Each header is checked within its own row, so no shuffle is needed.
    """
    return (
        headers.selectExpr("file_id", f"{split_fields('line_text')} AS raw_names")
        .selectExpr(
            "*", f"transform(raw_names, raw -> {standard_name_expr('raw')}) AS names"
        )
        .selectExpr(
            "file_id", "names", "posexplode_outer(raw_names) AS (place, raw_name)"
        )
        .selectExpr(
            "file_id",
            "place + 1 AS field_no",
            "raw_name",
            "names[place] AS standard_name",
            f"coalesce(names[place] = get({string_array_literal(STANDARD_HEADERS)}, place), false) AS in_place",
            "coalesce(array_size(names) - array_size(array_remove(names, names[place])) > 1, false) AS collides",
        )
    )


def infer_types(text_df: DataFrame) -> DataFrame:
    """Return the narrowest compatible type and the non-null count for each string column, by position.

    Each value yields a bitmask of compatible types, and the masks are intersected per column. Unlike
    the CSV reader's schema inference, the result does not depend on row order.
    """
    type_mask_cases = " ".join(
        f"WHEN {cast_or_null('value', _sql_type(name))} IS NOT NULL THEN {sum(_TYPE_BITS[dtype] for dtype in compatible_types)}"
        for name, compatible_types in _COMPATIBLE_TYPES.items()
    )
    # No number or date starts with a letter, so most strings can skip the cast attempts.
    is_text = "value >= 'A'"
    narrowest_type_cases = " ".join(
        f"WHEN bit_and(fits) & {bit} > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    type_masks = (
        text_df.selectExpr("posexplode_outer(array(*)) AS (place, value)")
        .selectExpr(
            "place",
            f"CASE WHEN value IS NULL THEN NULL WHEN {is_text} THEN 0 {type_mask_cases} ELSE 0 END AS fits",
        )
        .groupBy("place")
        .agg(*aliased_columns(fits="bit_and(fits)", filled="count(fits)"))
    )
    all_positions = text_df.sparkSession.range(
        len(text_df.columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")
    return (
        type_masks.union(all_positions)
        .groupBy(*aliased_columns(field_no="place + 1"))
        .agg(
            *aliased_columns(
                inferred_type=f"CASE {narrowest_type_cases} ELSE 'string' END",
                filled_values="sum(filled)",
            )
        )
    )


def with_inferred_types(text_df: DataFrame) -> DataFrame:
    """Cast each string column to the type returned by ``infer_types``. This triggers an extra scan."""
    types = {
        row.field_no: _sql_type(row.inferred_type)
        for row in infer_types(text_df).collect()
    }
    cast_exprs = {
        column: f"CAST({quoted(column)} AS {types[position]})"
        for position, column in enumerate(text_df.columns, 1)
    }
    return text_df.select(*aliased_columns(cast_exprs))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each data line's 27 typed fields, named by their raw headers, and its first validation error.

    ``reason`` is null for a valid line. Otherwise it is the first of ``field_count``,
    ``ill_typed`` and ``missing_key`` that applies, and ``field_no`` is the first invalid field.
    """
    text_schema = ", ".join(
        f"{name} string" for name in (*RECORD_COLUMNS, "miscounted")
    )
    # With an all-string schema, the parser marks a line as corrupt only if its field count is wrong.
    parse_expr = f"from_csv(line_text, '{text_schema}', map('columnNameOfCorruptRecord', 'miscounted')) AS text"
    cast_exprs = [
        f"{cast_or_null(f'text.{field.name}', field.type)} AS {quoted(field.header)}"
        for field in FIELDS
    ]
    type_error_cases = " ".join(
        f"WHEN text.{field.name} IS NOT NULL AND {quoted(field.header)} IS NULL THEN {position}"
        for position, field in enumerate(FIELDS, 1)
        if field.type != "string"
    )
    missing_key_cases = " ".join(
        f"WHEN text.{key} IS NULL THEN {RECORD_COLUMNS.index(key) + 1}"
        for key in KEY_COLUMNS
    )
    return (
        lines.selectExpr("*", parse_expr)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"CASE {type_error_cases} END AS ill_typed_at",
            f"CASE {missing_key_cases} END AS missing_at",
        )
        .selectExpr(
            "* EXCEPT (text, ill_typed_at, missing_at)",
            """CASE WHEN text.miscounted IS NOT NULL THEN 'field_count'
                    WHEN ill_typed_at IS NOT NULL THEN 'ill_typed'
                    WHEN missing_at IS NOT NULL THEN 'missing_key' END AS reason""",
            "IF(text.miscounted IS NULL, coalesce(ill_typed_at, missing_at), NULL) AS field_no",
        )
    )


def delivery_health(lines: DataFrame) -> DataFrame:
    """Return each delivered file's data line count, strict-load rejections by reason, and rejection rate.

    Use it to find data loggers that need attention. Lines that pass the fast path are counted without parsing.
    """
    prechecked_df = lines.selectExpr(
        "file_id", f"IF({PASSES_FAST_PATH}, NULL, line_text) AS line_text"
    )
    validated_df = validate_lines(prechecked_df).selectExpr(
        "file_id", "IF(line_text IS NULL, NULL, reason) AS reason"
    )
    reject_count_exprs = {
        f"{reason}_lines": f"count_if(reason = '{reason}')" for reason in REJECT_REASONS
    }
    return validated_df.groupBy("file_id").agg(
        *aliased_columns(
            data_lines="count(*)",
            **reject_count_exprs,
            rejected_share="count(reason) / count(*)",
        )
    )
