"""Scratch storage that survives executor loss, located under ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, to be deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table in the shared folder.

    Like a checkpoint, it truncates lineage. It also supports column pruning and reduces disk usage in
    multi-step jobs: upstream shuffle files are deleted immediately, and ``drop`` deletes the table itself.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        with shuffle_files_released(spark):
            rows.write.option("parquet.block.size", 32 << 20).option(
                "parquet.page.size.row.check.min", 1
            ).parquet(self._folder.path, mode="append", compression="zstd")
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def drop(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterward."""
        self._folder.remove()


class BatchedScratchTable:
    """A scratch table materialized in sequential batches, so only one batch's shuffle files are on disk at a time."""

    def __init__(self, batches: Iterable[DataFrame]) -> None:
        self._tables = [ScratchTable(rows) for rows in batches]
        self.rows = reduce(DataFrame.union, (table.rows for table in self._tables))

    def drop(self) -> None:
        """Delete the files of every batch. ``rows`` must not be read afterward."""
        for table in self._tables:
            table.drop()


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as each write completes, rather than at a later garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
