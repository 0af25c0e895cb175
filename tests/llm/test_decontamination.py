"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re
from math import ceil

import pytest

from millwright.llm import queries, queries_sql
from millwright.llm.decontamination import decontaminate
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    run_duckdb,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def runs(tokens, ngram_size):
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def compute_expected_overlap(text, items, min_words, min_coverage):
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item_tokens in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        ngram_size = min(min_words, ceil(min_coverage * len(item_tokens)))
        item_ngrams = set(runs(item_tokens, ngram_size))
        for start, ngram in enumerate(runs(tokens, ngram_size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
        while set(runs(tokens, longest_match + 1)) & set(
            runs(item_tokens, longest_match + 1)
        ):
            longest_match += 1
    return len(tokens), len(matched_positions), sorted(matched_ids), longest_match


@pytest.mark.parametrize(
    "min_words, min_coverage, automaton_bytes",
    [(6, 1.0, 1 << 20), (7, 0.6, 1 << 20), (6, 1.0, 400)],
)
def test_overlap_matches_brute_force_search(
    spark, min_words, min_coverage, automaton_bytes
):
    items = [(seed, generate_text(seed, 3 + seed, vocabulary=3)) for seed in range(22)]
    items += [
        (30, "X"),
        (31, "ÉA, İ"),
        (None, "tick tick tick"),
        (32, None),
        (33, "?!"),
        items[9],
        (34, items[9][1]),
    ]
    rows = [
        (seed, generate_text(seed, seed - 100, vocabulary=4))
        for seed in range(100, 160)
    ] + list(enumerate(EDGE_CASE_TEXTS))
    rows += [rows[40], (None, rows[50][1])]
    result_df = decontaminate(
        documents(spark, rows),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        min_words,
        min_coverage,
        automaton_bytes,
    )
    expected = [
        (doc_id, *compute_expected_overlap(text, items, min_words, min_coverage))
        for doc_id, text in rows
    ]
    assert collect_results(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "longest_match"
    ) == sort_rows(expected)


def test_removes_ten_word_overlap_and_keeps_nine_word_overlap(spark):
    benchmark_df = spark.createDataFrame(
        [(10, "a b c d e f g h i j k"), (9, "Short item")], BENCHMARK_SCHEMA
    )
    rows = [
        (1, "Été: A, b c d e\nf g h i j. Short ITEM; end"),
        (2, "a b c d e f g h i x short"),
        (3, None),
        (4, "item"),
    ]
    assert collect_results(
        decontaminate(documents(spark, rows), benchmark_df),
        "doc_id",
        "kept_text",
        "n_hit",
        "item_ids",
    ) == [
        (1, "Été: ; end", 12, ["10", "9"]),
        (2, "a b c d e f g h i x short", 0, []),
        (3, None, 0, []),
        (4, "item", 0, []),
    ]


def test_detects_passage_at_end_of_long_text(spark):
    passage = generate_text(1, 12)
    long_text = generate_text(2, 300_000)
    result_df = decontaminate(
        documents(spark, [(1, f"{long_text} {passage}")]),
        spark.createDataFrame([(1, passage)], BENCHMARK_SCHEMA),
    )
    assert collect_results(result_df, "word_spans", "kept_text") == [
        ([(300_000, 300_012)], f"{long_text} ")
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert collect_results(
        decontaminate(documents(spark, [(1, "a b")]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        decontaminate(
            documents(spark, []), spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_dir),
        run_duckdb(sample_dir, queries_sql.BENCHMARK_OVERLAP),
    )
