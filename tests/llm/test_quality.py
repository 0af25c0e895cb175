"""Tests for the quality classifier: k-NN votes against a full sort, edge cases and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_results,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed, num_words=60):
    """Generate synthetic low-quality text with junk symbols between words."""
    return generate_text(seed, num_words).replace(" ", "$$$ ")


def test_votes_are_weighted_average_of_nearest_neighbour_labels():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(5000, 8))
    vectors = rng.normal(size=(500, 8))
    labels = rng.integers(0, 2, len(examples))
    similarities = vectors @ examples.T
    nearest_indices = np.argsort(-similarities)[:, :7]
    expected = np.average(
        labels[nearest_indices],
        axis=1,
        weights=np.take_along_axis(similarities, nearest_indices, 1),
    )
    assert QualityModel(np.eye(8), examples, labels).votes(vectors, 7) == pytest.approx(
        expected
    )


def test_votes_include_tied_neighbours_and_exclude_negative_similarities():
    model = QualityModel(
        np.eye(1),
        np.array([[1.0], [1.0], [1.0], [1.0], [-1.0]]),
        np.array([1, 1, 1, 0, 0]),
    )
    assert model.votes(np.array([[1.0], [0.0]]), 2).tolist() == [0.75, 0.6]
    assert model.votes(np.array([[1.0]]), 50).tolist() == [0.75]


def test_one_close_example_outweighs_several_distant_ones():
    model = QualityModel(
        np.eye(2), np.array([[1.0, 0.0], *5 * [[0.8, 0.6]]]), np.array([0, *5 * [1]])
    )
    assert model.votes(np.array([[1.0, 0.0]]), 6, sharpness=16) == pytest.approx(
        [5 / (5 + 1.25**16)]
    )


def test_edge_case_rows_have_defined_scores(spark):
    train_rows = [
        (seed, generate_text(seed, 60) if seed % 4 else generate_corrupted_text(seed))
        for seed in range(40)
    ] + [(40, None), (None, "no id")]
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(41)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, train_rows + train_rows[:3]),
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
    )
    eval_rows = [
        (1, None),
        (2, " "),
        (3, generate_text(50, 80)),
        (4, generate_corrupted_text(51)),
        (5, f"{generate_text(52, 100)} {generate_corrupted_text(53, 200_000)}"),
    ]
    scores = [
        score
        for _, score in collect_results(
            score_quality(documents(spark, eval_rows), model, 5), "doc_id", "score"
        )
    ]
    assert len(model.labels) == 40
    assert scores == pytest.approx([0.75, 0.75, 1, 0, 0])


def test_training_set_is_capped_at_max_examples(spark):
    docs_df = documents(spark, [(seed, generate_text(seed, 5)) for seed in range(200)])
    assert (
        len(
            fit_quality_model(
                docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), max_examples=30
            ).examples
        )
        == 30
    )


def test_model_without_labels_returns_neutral_scores(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert (
        collect_results(
            score_quality(documents(spark, [(1, "text"), (1, "text")]), model), "score"
        )
        == [(0.5,)] * 2
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= 0.9
