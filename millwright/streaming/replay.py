"""Replay historical data through an incremental or streaming job in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.sources.archive import restore_csv_files
from millwright.streaming.job import FILES_PER_BATCH, StreamJob


def split_into_batches(
    rows: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` similarly sized, consecutive ranges of the non-null column ``order_col``."""
    if num_batches < 2:
        return [rows]
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    split_points = rows.selectExpr(
        f"CAST(percentile_approx({order_col}, array({percentiles}), 100) AS array<string>)"
    ).collect()[0][0]
    bounds = [
        f"CAST('{split_point}' AS {dict(rows.dtypes)[order_col]})"
        for split_point in split_points or ()
    ]
    lower_filters = ["true", *(f"{order_col} > {bound}" for bound in bounds)]
    upper_filters = [*(f"{order_col} <= {bound}" for bound in bounds), "true"]
    return [
        rows.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay_readings(
    job: StreamJob, table_path: str, folder: str, parts: int = 2
) -> DataFrame:
    """Stream a Parquet table of readings through a job in at least ``parts`` batches, and return its result.

    A table with enough files is streamed in place. Otherwise, it is split by arrival time and
    the job's input columns are staged in ``folder`` one batch at a time.
    """
    readings_df = job.spark.read.parquet(table_path)
    num_files = len(readings_df.inputFiles())
    if num_files < max(parts, 2):
        batches = [
            batch_df.selectExpr(*job.INPUTS)
            for batch_df in split_into_batches(readings_df, "arrived_at", parts)
        ]
        return _replay(job, batches, folder, _land_parquet)
    job.start(
        job.watch(table_path, min(num_files // parts, FILES_PER_BATCH))
    ).awaitTermination()
    return job.read()


def replay_csv_lines(
    job: StreamJob, lines_df: DataFrame, folder: str, parts: int = 2
) -> DataFrame:
    """Replay archived lines as CSV files in ``folder``, batched by ``file_id``, and return the job's result."""
    return _replay(
        job, split_into_batches(lines_df, "file_id", parts), folder, restore_csv_files
    )


def _land_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, mode="append")


def _replay(
    job: StreamJob,
    parts: list[DataFrame],
    folder: str,
    write_batch: Callable[[DataFrame, str], object],
) -> DataFrame:
    """Write each batch to ``folder`` and run the job from its checkpoint until all available data is processed."""
    for batch_df in parts:
        write_batch(batch_df, folder)
        job.start(job.watch(folder)).awaitTermination()
    return job.read()
