"""Tests for source mixing: hand-computed targets and exact word budgets."""

from collections import Counter

import pytest

from millwright.llm import mixing, queries
from millwright.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_results,
    read_sample_table,
)

SCHEMA = "doc_id long, text string, source string"


def totals(pairs):
    source_totals = Counter()
    for source, word_count in pairs:
        source_totals[source] += word_count
    return dict(source_totals)


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "😀", "B", "￿", "b", ""]
    weights_df = cyclic_weights(
        documents(spark, [(1, "", source) for source in sources], SCHEMA), [3, 1, 2]
    )
    assert dict(weights_df.collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_redistributes_excess_and_meets_budgets_exactly(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_SOURCES", broadcast_limit)
    sources = ["small"] * 2 + ["middle"] * 20 + ["large"] * 48 + [None] * 30
    rows = [
        (doc_id, f" {generate_text(doc_id, 10)}\n", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(200, None, "large"), (201, " \n", "blank")]
    weights = {"small": 3, "middle": 2, "large": 3, None: 1, "blank": 5}
    plan_df = plan_mix(documents(spark, rows, SCHEMA), weights, scale=1.5)

    # Of the 1500-word budget, "blank" and "small" are capped at 0 and 40, then "middle" at 400, leaving 1060.
    targets = {"blank": 0, "small": 40, "middle": 400, "large": 795, None: 265}
    plan_rows = collect_results(plan_df, "source", "size", "target", "taken")
    assert {source: target for source, _, target, _ in plan_rows} == pytest.approx(
        targets
    )
    assert (
        totals((source, sampled_words) for source, _, _, sampled_words in plan_rows)
        == targets
    )
    assert Counter(
        sampled_words for source, _, _, sampled_words in plan_rows if source == "large"
    ) == {20: 31, 15: 1, 10: 16, 0: 1}

    mixed_rows = collect_results(
        apply_mix_plan(plan_df), "doc_id", "epoch", "source", "text", "n_words"
    )
    assert (
        totals((source, len(text.split())) for _, _, source, text, _ in mixed_rows)
        | {"blank": 0}
        == targets
    )
    assert all(
        rows[doc_id][1].startswith(text) and len(text.split()) == num_words
        for doc_id, _, _, text, num_words in mixed_rows
    )
    assert len({row[:2] for row in mixed_rows}) == len(mixed_rows)


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    rows = [(None, generate_text(1, 10), "a")] * 4 + [
        (1, generate_text(2, 100_000), "unweighted")
    ]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), {"a": 1}, scale=22 / 100_040)
    assert collect_results(plan_df, "source", "taken") == [("a", 5)] * 4 + [
        ("unweighted", 0)
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert (
        apply_mix_plan(plan_mix(docs_df, cyclic_weights(docs_df, [1]))).collect() == []
    )


def test_query_meets_targets_regardless_of_partitioning(spark, sample_dir, settings):
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_sample_table(sample_dir, "documents")
    }
    plan_rows = sorted(queries.source_mix(spark, sample_dir).collect())
    assert [row.size for row in plan_rows] == [
        len(docs_by_id[doc_id]["text"].encode().split())
        for doc_id in sorted(docs_by_id)
    ]
    assert all(0 <= row.taken <= 2 * row.size for row in plan_rows)
    targets = {docs_by_id[row.doc_id]["source"]: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )
    assert totals(
        (docs_by_id[row.doc_id]["source"], row.taken) for row in plan_rows
    ) == pytest.approx(targets, abs=0.5)
    settings("spark.sql.shuffle.partitions", "13")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted(queries.source_mix(spark, sample_dir).collect()) == plan_rows
