"""Tests that Spark task retries do not change results, using injected mid-task failures."""

import pytest
from pyspark import TaskContext

from millwright.models import anomaly
from millwright.operators import reliability
from millwright.plans.daily_silver import DailyLoader, compute_partition_totals
from millwright.queries import loading_sql, predictions_sql, reliability_sql
from millwright.queries.common import CUTOFF, split_at_cutoff
from millwright.sources import landing
from millwright.sources.archive import parse_lines, restore_csv_files
from millwright.sources.csv_files import read_sensor_csv
from tests.comparison import assert_same_rows, run_duckdb


@pytest.fixture
def unreliable(spark, settings):
    """Yield a DataFrame wrapper that fails each task's first attempt after it has emitted its rows."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    retry_count = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        retry_count.add(1)

    yield lambda df: df.repartition(2).mapInArrow(fail_first_attempt, df.schema)
    assert retry_count.value > 0


def test_csv_restore_writes_each_line_once_on_retry(
    spark, unreliable, odd_dir, tmp_path
):
    lines = landing.read_csv_lines(spark, odd_dir)
    assert_same_rows(
        read_sensor_csv(spark, restore_csv_files(unreliable(lines), str(tmp_path))),
        parse_lines(lines),
    )


def test_load_writes_each_reading_once_on_retry(spark, unreliable, odd_dir, tmp_path):
    loader = DailyLoader(spark, str(tmp_path))
    loader.load(1, unreliable(landing.readings(spark, odd_dir)))
    assert_same_rows(
        compute_partition_totals(loader.silver.read()),
        run_duckdb(odd_dir, loading_sql.SILVER_PARTITIONED_WRITE),
    )


def test_ranking_is_stable_on_retry(spark, unreliable, odd_dir):
    ranking = reliability.fault_pareto(unreliable(landing.readings(spark, odd_dir)))
    assert_same_rows(ranking, run_duckdb(odd_dir, reliability_sql.FAULT_PARETO))


def test_salted_join_preserves_rows_on_retry(spark, settings, unreliable, odd_dir):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    history, holdout = split_at_cutoff(
        landing.readings(spark, odd_dir), "reading_time", CUTOFF
    )
    scores = anomaly.anomaly_scores(
        unreliable(holdout), anomaly.healthy_profiles(history)
    )
    assert_same_rows(
        scores, run_duckdb(odd_dir, predictions_sql.READING_ANOMALY_SCORES)
    )
