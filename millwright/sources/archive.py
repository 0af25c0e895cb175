"""Raw archive of delivered CSV files, stored as a table with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql import literal
from millwright.record import FIELDS
from millwright.sources.csv_typing import CsvTypeConverter

_NOT_BLANK = "trim(line_text) != ''"


def select_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each delivery, excluding blank headers."""
    return lines.filter(f"line_no = 0 AND {_NOT_BLANK}")


def data_lines(lines: DataFrame) -> DataFrame:
    """Return all non-blank lines after the header, including duplicates."""
    return lines.filter(f"line_no > 0 AND {_NOT_BLANK}")


def parse_lines(
    lines: DataFrame, *passthrough_cols: str, well_formed: bool = False, **options
) -> DataFrame:
    """Parse data lines exactly as the file reader would with these options, and append ``passthrough_cols``."""
    converter = CsvTypeConverter(options, well_formed)
    record = F.from_csv("line_text", converter.schema, options).alias("record")
    return converter.finish(
        data_lines(lines)
        .select(record, *passthrough_cols)
        .select("record.*", *passthrough_cols)
    )


def restore_csv_files(lines: DataFrame, folder: str) -> str:
    """Append the archived data lines to a folder as CSV files with headers, and return the folder.

    Fields are mapped by position, so deliveries can be combined: each task writes the lines it
    read under the standard header. This avoids a shuffle and produces evenly sized files
    regardless of the original delivery sizes.
    """
    header = literal(",".join(field.header for field in FIELDS) + "\n")
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    # The CSV reader treats a line of only tabs or control characters as blank unless it is quoted.
    line_expr = r"""IF(line_text RLIKE '\\A[\\x00-\\x20]+\\z', concat('"', line_text, '"'), line_text)"""
    text_df = data_lines(lines).selectExpr(
        f"concat(IF({is_first_row}, {header}, ''), {line_expr})"
    )
    text_df.write.mode("append").option("maxRecordsPerFile", 0).text(folder)
    return folder
