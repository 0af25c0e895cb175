"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from millwright.llm import large_families, queries
from millwright.llm.chosen_path import SearchPlan
from millwright.llm.near_duplicates import keep_class_representatives, jaccard_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    read_sample_table,
)


def compute_expected_duplicates(rows):
    """Return (doc_id, class_id, n_links) for each row by comparing all pairs."""
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split() if doc_id is not None else []
        shingle_sets.append(
            {
                hash(tuple(words[i : i + 5]))
                for i in range(max(len(words) - 4, bool(words)))
            }
        )
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 5 * min_size >= 4 * max_size > 0 and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return sort_rows(
        (row[0], min(rows[i][0] for i in component), n)
        for row, component, n in zip(rows, components, degrees)
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("block_size", [2, 16])
def test_links_and_classes_match_brute_force_when_clusters_span_blocks(
    spark, block_size
):
    base_text = generate_text(1, 150)
    source_words = generate_text(2, 400).split()
    long_text = generate_text(3, 200_000)
    texts = [apply_random_edits(base_text, seed, seed % 5) for seed in range(120)]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 10 + seed % 30)}"
        for seed in range(200, 260)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 5, 50),
        "Two Words",
        "two\twords",
        "two words more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (7, texts[7]), (8, base_text), (None, base_text)]
    classes_df = jaccard_classes(
        documents(spark, rows), small_bucket=4, block_size=block_size
    )
    assert sort_rows(
        classes_df.select("doc_id", "class_id", "n_links").collect()
    ) == compute_expected_duplicates(rows)


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    compared_row_counts = []
    original_links_in_tiles = large_families.links_in_tiles

    def spy_links_in_tiles(members_df, *args):
        compared_row_counts.append(members_df.count())
        return original_links_in_tiles(members_df, *args)

    monkeypatch.setattr(large_families, "links_in_tiles", spy_links_in_tiles)
    base_text = generate_text(1, 300)
    docs_df = documents(
        spark,
        [
            (doc_id, apply_random_edits(base_text, doc_id % 500, 2))
            for doc_id in range(600)
        ],
    )
    classes_df = jaccard_classes(docs_df, block_size=16)
    assert classes_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 599, 600)
    ]
    assert compared_row_counts == [0]


@pytest.mark.parametrize(
    "threshold, sample_block", [(0.8, 0), (0.8, 9), (0.5, 0), (1.0, 0)]
)
def test_intra_cluster_edges_match_brute_force_for_any_centre(
    spark, threshold, sample_block
):
    base_words = [f"w{i}" for i in range(50)]
    word_sets = [
        frozenset(
            base_words[trim_start : 50 - trim_end]
            + [f"{prefix}{i}" for i in range(num_extra)]
        )
        for trim_start in range(7)
        for trim_end in range(7)
        for prefix, num_extra in [("a", 0), ("a", 5), ("b", 5), ("b", 10)]
    ]
    labels = [i % 5 for i in range(len(word_sets))] + [9, 9]
    word_sets += [frozenset(["stranger"]), frozenset(["another"])]
    rows = [
        {
            "node": bytes([i]),
            "copies": i % 3 + 1,
            "text": " ".join(words),
            "label": labels[i],
        }
        for i, words in enumerate(word_sets)
    ]
    members_df = spark.createDataFrame(pa.Table.from_pylist(rows)).selectExpr(
        "*", "1L AS family", "100L AS parts", f"label = {sample_block} AS is_sample"
    )
    edges_df = large_families.find_intra_cluster_edges(
        members_df, 1, threshold, block_size=16
    )
    expected = {
        bytes([i]): sum(
            j % 3 + 1
            for j, b in enumerate(word_sets)
            if j != i and len(a & b) / len(a | b) >= threshold
        )
        for i, a in enumerate(word_sets)
    }
    assert dict(edges_df.groupBy("node").sum("links").collect()) == {
        node: n for node, n in expected.items() if n
    }


def test_threshold_is_inclusive_and_lowest_id_per_class_is_kept(spark):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    rows = [
        (5, " ".join(at_threshold)),
        (3, " ".join(at_threshold[:84])),
        (6, " ".join(below_threshold)),
        (7, " ".join(below_threshold[:83])),
    ]
    docs_df = documents(
        spark, [*rows, rows[1], (8, None), (9, None), (None, rows[0][1])]
    )
    classes_df = jaccard_classes(docs_df)
    assert collect_results(
        keep_class_representatives(docs_df, classes_df), "doc_id"
    ) == [(3,), (6,), (7,), (8,), (9,), (None,)]


def test_pairs_at_threshold_meet_target_recall(spark):
    word_lists = [generate_text(seed, 54).split() for seed in range(1000)]
    rows = [
        (2 * n + truncated, " ".join(words[: 54 - 10 * truncated]))
        for n, words in enumerate(word_lists)
        for truncated in (0, 1)
    ]
    classes_df = jaccard_classes(
        documents(spark, rows), recall=0.9, max_depth=2, small_bucket=1
    )
    assert 0.88 <= classes_df.filter("n_links = 1").count() / len(rows) < 1


def test_higher_recall_or_depth_requires_more_runs():
    runs = [
        SearchPlan.for_recall(0.8, *params).runs
        for params in [(0.9, 2), (0.999, 2), (0.999, 6)]
    ]
    assert runs == sorted(set(runs))
    with pytest.raises(ValueError):
        SearchPlan.for_recall(0.8, 1.0, 3)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert keep_class_representatives(docs_df, jaccard_classes(docs_df)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(sample_dir, "documents")
    ]
    assert sort_rows(
        queries.near_duplicate_classes(spark, sample_dir).collect()
    ) == compute_expected_duplicates(rows)
