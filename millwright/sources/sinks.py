"""Full-overwrite sinks: Parquet folders, and single CSV files for BI tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.functions.sql import literal, aliased_columns, quoted
from millwright.logs import timed
from millwright.sources.filesystem import exists, contains_only

_ASCII_WHITE_SPACE = " \t\n\v\f\r"
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output, so a mistyped path can't overwrite unrelated files."""
    if not contains_only(spark, path, _SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"Refusing to replace {path}, which holds something other than a stored table"
        )


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet folder with ``rows``.

    Spark clears the folder first, so ``rows`` must not be read from it. Use ``DayTable.restate`` for that case.
    """
    _require_replaceable(rows.sparkSession, path)
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    with timed("replace_table", path):
        output_df.write.options(**_OVERWRITE_OPTIONS).parquet(
            path, "overwrite", list(partition_by)
        )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``write_table`` and read it back."""
    write_table(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to the folder completed successfully."""
    return exists(spark, f"{path}/_SUCCESS")


def export_csv(summary_df: DataFrame, path: str, sort_cols: Sequence[str]) -> DataFrame:
    """Overwrite a folder with one sorted CSV file with a header, and read it back with ``read_export``.

    A single task writes the file, so use this only for summaries, never for readings; the
    upstream aggregation still runs in parallel. String columns are trimmed after sorting.
    """
    _require_replaceable(summary_df.sparkSession, path)
    trim_exprs = {
        name: (
            f"btrim({quoted(name)}, {literal(_ASCII_WHITE_SPACE)})"
            if dtype == "string"
            else quoted(name)
        )
        for name, dtype in summary_df.dtypes
    }
    sorted_df = (
        summary_df.repartition(1)
        .sortWithinPartitions(*sort_cols)
        .select(*aliased_columns(trim_exprs))
    )
    with timed("export_csv", path):
        sorted_df.write.option("maxRecordsPerFile", 0).csv(
            path,
            "overwrite",
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return read_export(summary_df.sparkSession, path, summary_df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported file as a BI tool would, adding each row's 1-based position in the file (``row_no``)."""
    # A multiLine read never splits the file, so the generated ids are consecutive from 0.
    exported_df = spark.read.csv(path, schema, header=True, multiLine=True)
    return exported_df.selectExpr("monotonically_increasing_id() + 1 AS row_no", "*")
