"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from millwright.llm import prefix_doubling, queries
from millwright.llm.exchange import Exchange
from millwright.llm.repeat_sieve import find_candidate_phrases
from millwright.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    read_sample_table,
)


def compute_expected_dedup(rows, window):
    """Yield the expected (doc_id, removed_spans, kept_bytes) for each row."""
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_substring_dedup(spark, rows, *args):
    results = collect_results(
        remove_repeated_substrings(documents(spark, rows), *args),
        "doc_id",
        "removed_spans",
        "kept_bytes",
    )
    return sort_rows(
        (doc_id, list(map(tuple, spans)), kept_bytes)
        for doc_id, spans, kept_bytes in results
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(50, 1 << 20), (50, 2000), (17, 5000), (2, 5000)]
)
def test_removed_bytes_match_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    source = generate_text(1, 600).replace("w1", "é😀")

    def concat_random_substrings():
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 5))]
        return "".join(
            source[start : start + rng.choice([20, 48, 50, 60, 700])]
            for start in starts
        )

    texts = [concat_random_substrings() for _ in range(60)] + [
        "".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)
    ]
    texts += EDGE_CASE_TEXTS * 2 + texts[:5] * 4 + ["\0" * 49, "\0" * 50, "\0" * 51]
    rng.shuffle(texts)
    rows = [(3 * n - 100, text) for n, text in enumerate(texts)]
    rows += [rows[70], (rows[71][0], source), (None, source), (1 << 62, source)]
    assert run_substring_dedup(spark, rows, window, block_bytes) == sort_rows(
        compute_expected_dedup(rows, window)
    )


@pytest.mark.parametrize("fan_out", [512, 8], ids=["direct", "relayed"])
def test_pairs_from_many_blocks_are_shuffled_in_batches(spark, monkeypatch, fan_out):
    rng = random.Random(0)
    source = generate_text(1, 6000)
    shuffle_sizes = []
    starts = [rng.randrange(len(source)) for _ in range(150)]
    rows = [(n, source[start : start + 400]) for n, start in enumerate(starts)]

    class SpyExchange(Exchange):
        def deliver(self, messages_df, *args):
            shuffle_sizes.append(
                messages_df.selectExpr("coalesce(sum(length(body)), 0)").first()[0]
            )
            return Exchange.deliver(self, messages_df, *args)

    monkeypatch.setattr(
        prefix_doubling, "Exchange", partial(SpyExchange, fan_out=fan_out)
    )
    assert run_substring_dedup(spark, rows, 24, 300) == sort_rows(
        compute_expected_dedup(rows, 24)
    )
    assert max(shuffle_sizes) < sum(shuffle_sizes) / 6


def test_removes_50_byte_match_and_keeps_49_byte_match(spark):
    a = generate_text(1, 20)[:50]
    b = generate_text(2, 20)[:60]
    rows = [(1, f"<{a}>{a}|{b[:30]}"), (2, f"{b[30:]}({a})"), (3, f"[{a[:49]}]{b}")]
    assert run_substring_dedup(spark, rows) == [
        (1, [], rows[0][1].encode()),
        (2, [(31, 81)], f"{b[30:]}()".encode()),
        (3, [], rows[2][1].encode()),
    ]


def test_long_duplicate_is_removed_entirely(spark):
    long_text = generate_text(1, 250_000)
    assert run_substring_dedup(spark, [(1, long_text), (2, f"<{long_text}>")]) == [
        (1, [], long_text.encode()),
        (2, [(1, len(long_text) + 1)], b"<>"),
    ]


def test_periodic_text_is_split_into_few_phrases_of_bounded_size(spark):
    rows = [
        (doc_id, byte_value, bytes([byte_value]) * 20_000)
        for byte_value in range(256)
        for doc_id in (1, 2)
    ]
    phrases_df = find_candidate_phrases(
        spark.createDataFrame(rows, "id long, text_hash long, text binary"), 50, 1 << 20
    )
    window_counts = [
        row[0] for row in phrases_df.selectExpr("length(content) - 49").collect()
    ]
    assert (
        len(window_counts) < 8 * len(rows)
        and max(window_counts) < 5000
        and sum(window_counts) == len(rows) * (20_000 - 49)
    )


def test_hash_collisions_do_not_merge_distinct_pairs(monkeypatch):
    monkeypatch.setattr(prefix_doubling, "mixed", np.zeros_like)
    order, group_offsets, _ = prefix_doubling._group_equal_pairs(
        np.uint64([1, 2, 1, 1]), np.uint64([5, 5, 6, 5])
    )
    assert [group.tolist() for group in np.split(order, group_offsets[1:-1])] == [
        [0, 3],
        [2],
        [1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in compute_expected_dedup(texts.items(), 50)
    ]
    assert sort_rows(
        queries.repeated_substrings(spark, sample_dir).collect()
    ) == sort_rows(expected)
