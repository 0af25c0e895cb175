"""Batch and streaming readers for folders of logger CSV files with header rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.clock import to_utc
from millwright.record import FIELDS
from millwright.sources.csv_typing import CsvTypeConverter

# Deliveries are stored in subfolders by plant and day.
_OPTIONS = {"header": True, "recursiveFileLookup": True}

# By default a stream skips files over a week older than the newest, and backfills often preserve modification times.
WATCH_OPTIONS = {"maxFileAge": "365000d", "recursiveFileLookup": True}


def read_sensor_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a file or folder into the 27 typed columns, using the raw header names.

    Fields are mapped by position, regardless of the header. Empty, missing and malformed fields become
    null and extra fields are dropped, so no line is lost. ``options`` are passed to Spark's CSV reader,
    for example ``mode="FAILFAST"``, ``enforceSchema=False`` or ``dateFormat``.
    """
    converter = CsvTypeConverter(options)
    return converter.finish(
        spark.read.schema(converter.schema).options(**_OPTIONS | options).csv(path)
    )


def stream_sensor_csv(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream new files from a folder regardless of file age, parsing them as ``read_sensor_csv`` does."""
    converter = CsvTypeConverter(options)
    reader = spark.readStream.schema(converter.schema).options(
        **_OPTIONS | WATCH_OPTIONS | options
    )
    return converter.finish(reader.csv(folder))


def read_untyped_csv(
    spark: SparkSession, path: str, num_columns: int = len(FIELDS)
) -> DataFrame:
    """Read the first ``num_columns`` fields of every line as strings, with no declared schema."""
    raw_df = spark.read.options(**_OPTIONS).csv(path)
    if len(raw_df.columns) < num_columns:
        # Spark infers the column count from one file's header, so a short header would truncate other files' rows.
        padded_schema = raw_df.schema[:]
        for position in range(len(raw_df.columns), num_columns):
            padded_schema.add(f"_c{position}", "string")
        raw_df = spark.read.schema(padded_schema).options(**_OPTIONS).csv(path)
    return raw_df.drop(*raw_df.columns[num_columns:])


@contextmanager
def small_files_packed(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config to pack many small files into each task.

    By default Spark runs one listing task per input path, and counts every file as at least 4 MB.
    """
    overrides = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files without opening them: ``file_name``, ``uri``, ``file_size`` and ``arrived_at`` (mtime)."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path AS file_name",
        "_metadata.file_path AS uri",
        "length AS file_size",
        f"{to_utc('modificationTime')} AS arrived_at",
    )


def split_size(spark: SparkSession, total_bytes: int) -> int:
    """Estimate Spark's split size in bytes for a scan of ``total_bytes``. Files below the split size are not split."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    open_cost_bytes = parse_bytes(spark.conf.get("spark.sql.files.openCostInBytes"))
    max_partition_bytes = parse_bytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return min(
        max_partition_bytes,
        max(open_cost_bytes, total_bytes // spark.sparkContext.defaultParallelism),
    )


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``line_text`` with its file path (``file_id``), ``split`` offset and order in the split (``place``)."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
