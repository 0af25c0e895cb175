"""Ingest CSV files from a drop folder into the landing tables used by all reports and loads."""

import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.sql import aliased_columns
from millwright.operators.csv_checks import number_lines
from millwright.record import RECORD_COLUMNS
from millwright.sources import landing
from millwright.sources.archive import parse_lines
from millwright.sources.csv_files import (
    list_files,
    read_text_lines,
    small_files_packed,
    split_size,
)
from millwright.sources.filesystem import (
    list_committed_numbers,
    contains_only,
    mark_committed,
)
from millwright.sources.sinks import is_complete, replace_table, write_table

log = logging.getLogger(__name__)


def land_csv_files(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    files_per_run: int = 10_000,
    **csv_options,
) -> list[int]:
    """Append new and changed files to the landing tables and return the committed run numbers.

    A file is ingested if its size or modification time differs from its last landed version, regardless of
    age. No other file is opened. Each version is recorded as a delivery, with its modification time as the
    arrival time. Zero-byte files are treated as not yet written. Externally maintained tables are created
    empty if missing and otherwise left unchanged.

    Runs are append-only, and each adds one partition per table. The next call resumes an interrupted run.
    """
    for name in landing.LANDED_TABLES:
        if not contains_only(
            spark, landing.table_path(data_dir, name), f"{landing.RUN_COLUMN}=*"
        ):
            raise FileExistsError(
                f"Refusing to add to {landing.table_path(data_dir, name)}, which was not landed here"
            )
    with small_files_packed(spark):
        # Cache the listing so that all runs of a backlog see the same file sizes and modification times.
        listed = list_files(spark, input_dir).persist()
        try:
            for name, schema in landing.MAINTAINED_TABLES.items():
                empty = spark.createDataFrame([], schema).limit(0)
                empty.write.parquet(landing.table_path(data_dir, name), mode="ignore")
            return _land_listed_files(
                spark, listed, data_dir, files_per_run, csv_options
            )
        finally:
            listed.unpersist()


def _land_listed_files(
    spark: SparkSession,
    listed: DataFrame,
    data_dir: str,
    files_per_run: int,
    csv_options: dict,
) -> list[int]:
    """Resume any interrupted run, then start new runs until every listed file is ingested."""
    runs_dir = f"{data_dir}/intake_runs"
    committed_runs = []
    while True:
        run = max(list_committed_numbers(spark, runs_dir), default=0) + 1
        run_paths = {
            name: landing.run_path(data_dir, name, run)
            for name in landing.LANDED_TABLES
        }
        may_have_backlog = is_complete(spark, run_paths[landing.CSV_LINES])
        if not may_have_backlog:
            deliveries = landing.deliveries(spark, data_dir) if run > 1 else None
            chosen = replace_table(
                _select_pending_files(listed, deliveries, run, files_per_run),
                f"{runs_dir}/{run}",
            )
            sizes = dict(chosen.select("file_name", "file_size").collect())
            if not sizes:
                return committed_runs
            log.info("Landing %d files in run %d", len(sizes), run)
            write_table(
                _read_numbered_lines(spark, chosen, sizes), run_paths[landing.CSV_LINES]
            )
            may_have_backlog = len(sizes) == files_per_run

        # Build the remaining tables from stored data, so they match the lines even if the source files have changed.
        chosen = spark.read.parquet(f"{runs_dir}/{run}")
        lines = spark.read.parquet(run_paths[landing.CSV_LINES])
        readings = parse_lines(
            lines.join(F.broadcast(chosen), "file_id"), "arrived_at", **csv_options
        )
        tables = {
            landing.READINGS: readings.toDF(*RECORD_COLUMNS, "arrived_at"),
            landing.DELIVERIES: chosen.drop("uri"),
        }
        for name, df in tables.items():
            if not is_complete(spark, run_paths[name]):
                write_table(df, run_paths[name])
        mark_committed(spark, runs_dir, run)
        committed_runs.append(run)
        if not may_have_backlog:
            return committed_runs


def _read_numbered_lines(
    spark: SparkSession, chosen: DataFrame, sizes: dict[str, int]
) -> DataFrame:
    """Read the selected files as numbered lines. Only files too large for one task are scanned twice."""
    split_bytes = split_size(spark, sum(sizes.values()))
    scans = []
    for is_large in (False, True):
        if paths := [
            _escape_glob(name)
            for name, size in sizes.items()
            if (size > split_bytes) == is_large
        ]:
            scans.append(
                read_text_lines(spark, paths).withColumn("is_large", F.lit(is_large))
            )
    lines = reduce(DataFrame.union, scans).withColumnRenamed("file_id", "uri")
    return number_lines(lines.join(F.broadcast(chosen), "uri"), large="is_large")


def _select_pending_files(
    listed: DataFrame, deliveries: DataFrame | None, run: int, max_files: int
) -> DataFrame:
    """Return up to ``max_files`` of the oldest new or changed files, as delivery rows with a ``uri`` column."""
    version = "struct(file_size, arrived_at)"
    if deliveries is None:
        listed = listed.selectExpr("*", "NULL AS landed")
    else:
        latest = deliveries.groupBy("file_name").agg(
            *aliased_columns(landed=f"max_by({version}, file_id)")
        )
        listed = listed.join(latest, "file_name", "left").filter(
            f"landed IS DISTINCT FROM {version}"
        )
    return (
        listed.orderBy("arrived_at", "file_name")
        .limit(max_files)
        .selectExpr(
            f"{run * landing.IDS_PER_RUN}L + row_number() OVER (ORDER BY arrived_at, file_name) AS file_id",
            "file_name",
            "arrived_at",
            "file_size",
            "IF(landed IS NULL, 'new', 'changed') AS action",
            "uri",
        )
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
