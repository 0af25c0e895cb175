"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.hash_arrays import HashArrays, KeySpace
from millwright.llm.ngram_model import fit_ngrams, load_ngrams, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_results,
    read_sample_table,
)

START, END = "start", "end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.words = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = defaultdict(int)
        self.reserved = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            can_estimate = n[1] and n[2] and n[3] and n[4]
            estimated_discounts = (
                [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[length] = (
                [0, *estimated_discounts]
                if min(estimated_discounts) > 0
                else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text):
        tokens = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.chance(ngram[1:])
        total = self.totals.get(ngram[:-1])
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.reserved[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def figures(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            sum(log10(self.chance(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order, shards", [(1, None), (2, 5), (4, 3)])
def test_scores_match_reference_model(spark, order, shards):
    train_texts = (
        [generate_text(seed, seed % 40, vocabulary=3 + seed) for seed in range(150)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    eval_texts = (
        train_texts[::9]
        + [generate_text(seed, 30, vocabulary=200).upper() for seed in range(500, 510)]
        + EDGE_CASE_TEXTS
    )
    model = fit_ngrams(
        documents(spark, [(None, text) for text in train_texts]), order, shards=shards
    )
    scored_df = score_texts(documents(spark, enumerate(eval_texts)), model)
    reference = ReferenceNgramModel(train_texts, order)
    for doc_id, *metrics in collect_results(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    ):
        assert metrics == pytest.approx(
            reference.figures(eval_texts[doc_id]), rel=1e-6, abs=1e-4
        )


def test_long_text_is_counted_and_scored_without_truncation(spark):
    docs_df = documents(spark, [(1, "tick tock " * 600_000)])
    model = fit_ngrams(docs_df, 2)
    [(n_known, perplexity)] = collect_results(
        score_texts(docs_df, model), "n_known", "perplexity"
    )
    assert (model[0].tokens, model[0].kinds, n_known) == (1_200_001, 3, 1_200_001)
    assert 1 < perplexity < 1.001


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = fit_ngrams(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    scored_df = score_texts(documents(spark, [(1, "a b")]), model)
    assert collect_results(scored_df, "n_tokens", "n_known", "score", "base_score") == [
        (3, 0, 0, 0)
    ]


def test_executors_load_saved_model_from_non_mountable_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    docs_df = documents(spark, [(1, "a b a")])
    fit_ngrams(docs_df, 2, "viewfs://models/all")
    [(score,)] = collect_results(
        score_texts(docs_df, load_ngrams(spark, "viewfs://models/all")), "score"
    )
    assert score == pytest.approx(ReferenceNgramModel(["a b a"], 2).figures("a b a")[3])


@pytest.mark.parametrize("entries", [1, 1000, 700_000])
def test_sparse_and_dense_shards_round_trip(tmp_path, entries):
    key_space = KeySpace(1)
    rng = np.random.default_rng(entries)
    hashes = rng.integers(0, 1 << 64, entries + 1000, np.uint64)
    rows = rng.integers(1, 300, (entries, 2)).astype(float)
    order = np.argsort(key_space.keys(hashes[:entries]))
    (tmp_path / "shard=0").mkdir()
    (tmp_path / "shard=0/part-0").write_bytes(
        key_space.shard_file(key_space.keys(hashes)[order], rows[order])
    )
    actual = HashArrays(key_space, 2, tmp_path.as_uri(), frozenset([0])).lookup(hashes)
    assert (actual[:entries] == rows).all() and not actual[entries:].any()


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if crc32(b"%d" % doc_id) % 7 != 2], 3
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        reference.words.total()
    }
    for row in rows:
        metrics = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert metrics == pytest.approx(reference.figures(texts[row.doc_id]), rel=1e-6)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
