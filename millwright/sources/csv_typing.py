"""CSV type conversion shared by batch reads, streams and the line archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millwright.functions.csv_text import cast_or_null
from millwright.functions.sql import literal, aliased_columns, quoted
from millwright.record import FIELDS

# Types that Spark parses too leniently, each mapped to the reader option that sets a custom format.
_LENIENT_TYPES = {
    "double": None,
    "date": "dateformat",
    "timestamp_ntz": "timestampntzformat",
}


class CsvTypeConverter:
    """Two-step type conversion for the given Spark CSV parser options.

    Spark accepts ``98.6F`` as a number and ``2025-01-13 noon`` as a date, so ``schema`` declares such
    fields as strings and ``finish`` casts them using the same formats as the quarantine checks. Input
    known to be ``well_formed`` skips the second step.
    """

    def __init__(self, options: Mapping[str, object], well_formed: bool = False):
        csv_options = {key.lower(): str(value) for key, value in options.items()}
        self._mode = csv_options.get("mode", "PERMISSIVE").upper()
        types_to_cast = (
            []
            if well_formed
            else [
                sql_type
                for sql_type, option in _LENIENT_TYPES.items()
                if option not in csv_options
            ]
        )
        self._as_text = [field for field in FIELDS if field.type in types_to_cast]
        self.schema = ", ".join(
            f"{quoted(f.header)} {'string' if f in self._as_text else f.type}"
            for f in FIELDS
        )

    def finish(self, parsed_df: DataFrame) -> DataFrame:
        """Cast the remaining fields. Depending on the mode, a bad value is nulled, drops its row or fails the job."""
        column_exprs = {name: quoted(name) for name in parsed_df.columns}
        for header, _, sql_type in self._as_text:
            raw_col = quoted(header)
            cast_expr = cast_or_null(raw_col, sql_type)
            if self._mode == "DROPMALFORMED":
                parsed_df = parsed_df.filter(
                    f"{raw_col} IS NULL OR {cast_expr} IS NOT NULL"
                )
            elif self._mode == "FAILFAST":
                error_expr = f"raise_error(concat({literal(f'Ill-typed {header}: ')}, {raw_col}))"
                cast_expr = (
                    f"coalesce({cast_expr}, IF({raw_col} IS NULL, NULL, {error_expr}))"
                )
            column_exprs[header] = cast_expr
        return parsed_df.select(*aliased_columns(column_exprs))
