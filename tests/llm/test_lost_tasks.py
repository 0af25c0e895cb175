"""Tests that task retries do not change results. Failures are injected after each task has produced its output."""

import pytest
from pyspark import TaskContext

from millwright.llm import ngram_model
from millwright.llm.near_duplicates import jaccard_classes
from millwright.llm.ngram_model import fit_ngrams, score_texts
from millwright.llm.substring_dedup import remove_repeated_substrings
from millwright.sources.workspace import ScratchTable
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize(
    "operator",
    [
        jaccard_classes,
        remove_repeated_substrings,
        lambda docs_df: score_texts(docs_df, fit_ngrams(docs_df, shards=3)),
    ],
    ids=["join", "substrings", "language model"],
)
def test_retried_intermediate_writes_do_not_change_results(
    spark, monkeypatch, settings, operator
):
    docs_df = documents(
        spark,
        [
            (seed, f"{generate_text(seed % 7, 80)} {generate_text(seed, seed % 3)}")
            for seed in range(30)
        ],
    )
    expected = operator(docs_df).toArrow()
    retry_count = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        retry_count.add(1)

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    original_init = ScratchTable.__init__
    original_store_shards = ngram_model.store_shards
    monkeypatch.setattr(
        ScratchTable,
        "__init__",
        lambda table, df: original_init(table, inject_task_failure(df)),
    )
    monkeypatch.setattr(
        ngram_model,
        "store_shards",
        lambda df, output_dir: original_store_shards(
            inject_task_failure(df), output_dir
        ),
    )
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_same_rows(operator(docs_df), expected, tolerance=1e-6)
    assert retry_count.value > 0
