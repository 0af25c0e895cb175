"""Tests for language identification: code lengths against a byte-level PPM reference, and held-out accuracy."""

from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import pyarrow as pa
import pytest

from millwright.llm import queries
from millwright.llm.language_id import fit_language_model, identify_language
from millwright.llm.texts import Texts
from tests.llm.corpus import (
    generate_syllable_text,
    documents,
    collect_results,
    read_sample_table,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"north": "kra skø tt um", "south": "la li ó ne"}
TRAINING = [
    (seed, generate_syllable_text(seed, SYLLABLES[language]), language)
    for seed, language in enumerate(list(SYLLABLES) * 10)
]


def compute_expected_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[text[pos - length : pos]]
                for length in range(min(order, pos), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (90, None, "north"),
        (91, "", "silent"),
        (92, "unlabelled", None),
        TRAINING[0],
        (None, *TRAINING[1][1:]),
    ]
    return fit_language_model(documents(spark, TRAINING + edge_case_rows, SCHEMA))


def test_code_lengths_match_reference_ppm_with_exclusion(model):
    texts = [
        "",
        "k",
        "la kra\0 😀 lililiskø",
        generate_syllable_text(99, SYLLABLES["south"]),
        "never seen",
    ]
    expected = [
        [
            compute_expected_bits(
                [sample.encode() for _, sample, label in TRAINING if label == language],
                text.encode(),
                4,
            )
            for text in texts
        ]
        for language in SYLLABLES
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(Texts.of(pa.array(texts))).tolist() == [
        pytest.approx(row) for row in expected
    ]


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    long_text = f"{generate_syllable_text(1, SYLLABLES['north'], 50_000)} {generate_syllable_text(2, SYLLABLES['south'], 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ?! 😀"),
        (4, "ó"),
        (5, long_text),
        (6, "kraum"),
        (6, "kraum"),
    ]
    predictions = collect_results(
        identify_language(documents(spark, rows), model), "doc_id", "lang_pred", "score"
    )
    assert [language for _, language, _ in predictions] == ["und"] * 3 + [
        "south"
    ] * 2 + ["north"] * 2
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in predictions
    )


def test_breaks_ties_by_language_name(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert (
        collect_results(
            identify_language(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_sample_bytes_limits_model_size(spark):
    small_model = fit_language_model(
        documents(spark, TRAINING, SCHEMA), order=6, sample_bytes=800
    )
    assert 0 < sum(len(tree.grams) for tree in small_model.trees.values()) <= 7 * 800


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).collect() == []
    assert collect_results(
        identify_language(documents(spark, [(1, "la")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98
