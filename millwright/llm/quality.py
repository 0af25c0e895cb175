"""Weighted k-nearest-neighbour quality classifier using latent semantic analysis (LSA; Deerwester et al., 1990)."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import argsort_hashes, mixed, segment_ids
from millwright.llm.tasks import Columns, column, with_computed_columns
from millwright.llm.texts import Texts, tokenize_words

# Number of feature buckets for each of a word's three terms: its hash, its shape, and the distance to its previous use.
_WORD_TERMS = 640
_SHAPE_TERMS = 368
_RECURRENCE_TERMS = 16
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

# Word shapes map uppercase to "A", digits to "0", and lowercase and non-ASCII bytes to "a". Symbols are unchanged.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)

_SIMILARITIES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection matrix, with the L2-normalized embeddings and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vectors(self, texts: Texts) -> np.ndarray:
        """Return the L2-normalized LSA embedding of each text. Texts with no words map to the zero vector."""
        return _l2_normalize(_term_weights(texts) @ self.projection)

    def votes(
        self, vectors: np.ndarray, n_neighbours: int, sharpness: float = 1
    ) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours by exact cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth_index = -min(n_neighbours, len(self.labels))
        batch_size = max(1, _SIMILARITIES_PER_BLOCK // len(self.labels))
        for start in range(0, len(vectors), batch_size):
            similarities = vectors[start : start + batch_size] @ self.examples.T
            kth_similarity = np.partition(similarities, kth_index, axis=1)[
                :, [kth_index]
            ]
            row_idx, neighbour_idx = np.nonzero(
                similarities >= np.maximum(kth_similarity, np.finfo(np.float32).tiny)
            )
            weights = (
                similarities[row_idx, neighbour_idx].astype(np.float64) ** sharpness
            )
            total_weight = np.bincount(row_idx, weights, len(similarities))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[neighbour_idx], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_components: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    The limit bounds how much data is collected and broadcast. Labels other than 0 and 1, null ids and
    texts with no words are ignored, and (text, label) pairs are deduplicated. The latent space is spanned
    by the top ``n_components`` singular vectors of the examples' TF-IDF matrix.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sample_key = F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / (1 << 52)
    # Prefilter so the task that merges the top rows doesn't receive max_examples rows from every partition.
    candidate_labels = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    ).distinct()
    sampled_labels = candidate_labels.orderBy(sample_key, "label").limit(max_examples)
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id").select("text", "label").distinct()
    )

    def compute_weights(values: pa.Array) -> Columns:
        return {
            "weights": [
                row.tobytes()
                for row in _term_weights(Texts.of(values)).astype(np.float16)
            ]
        }

    sample = (
        with_computed_columns(
            examples, compute_weights, "weights binary", F.col("text")
        )
        .select(F.xxhash64("text").alias("draw"), "label", "weights")
        .orderBy("draw", "label")
        .take(max_examples)
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in sample), np.float16
    ).reshape(-1, _TERMS)
    has_words = weights.any(axis=1)
    weights = weights[has_words].astype(np.float32)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    _, eigenvectors = np.linalg.eigh((weights.T @ weights) * np.outer(idf, idf))
    components = eigenvectors[:, ::-1][:, : min(n_components, len(weights))]
    projection = (idf[:, None] * components).astype(np.float32)
    return QualityModel(
        projection,
        _l2_normalize(weights @ projection),
        np.array([row.label for row in sample])[has_words],
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    n_neighbours: int = 15,
    sharpness: float = 16,
    text_column: str = "text",
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 to each document, replacing any existing column of that name.

    Each full text is compared with every training example. The score is the weighted mean label of the
    ``n_neighbours`` nearest examples, including ties. Only positive cosine similarities count, and each is
    raised to the power ``sharpness``, so two close examples of a rare kind outweigh many distant ones.
    A text with no such neighbours, such as a null or empty one, gets the mean training label, or 0.5 if
    the model has no examples. Scoring requires no shuffle.
    """
    if n_neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(values: pa.Array) -> Columns:
        return {
            "score": model_bc.value.votes(
                model_bc.value.vectors(Texts.of(values)), n_neighbours, sharpness
            )
        }

    return with_computed_columns(docs, score_batch, "score double", column(text_column))


def _term_weights(texts: Texts) -> np.ndarray:
    """Return each text's L2-normalized term frequencies, square-root scaled so common terms don't dominate."""
    words = tokenize_words(texts)
    text_idx = segment_ids(words.offsets)
    n_texts = len(texts.lengths)

    length_bucket = np.frexp(words.ends - words.starts)[1].astype(np.uint64)
    first_shape = _SHAPE_OF_BYTE[texts.data[words.starts]]
    last_shape = _SHAPE_OF_BYTE[texts.data[words.ends - 1]]
    shapes = mixed(
        length_bucket << np.uint64(16) | first_shape << np.uint64(8) | last_shape
    )

    order = argsort_hashes(words.hashes)
    prev_idx, next_idx = order[:-1], order[1:]
    is_repeat = (words.hashes[prev_idx] == words.hashes[next_idx]) & (
        text_idx[prev_idx] == text_idx[next_idx]
    )
    recurrence = np.zeros(len(order), np.int64)
    recurrence[next_idx[is_repeat]] = np.minimum(
        np.frexp((next_idx - prev_idx)[is_repeat])[1], _RECURRENCE_TERMS - 1
    )

    counts = [
        np.bincount(
            text_idx * width + (terms % width).astype(np.int64),
            minlength=n_texts * width,
        ).reshape(n_texts, width)
        for terms, width in (
            (words.hashes, _WORD_TERMS),
            (shapes, _SHAPE_TERMS),
            (recurrence, _RECURRENCE_TERMS),
        )
    ]
    return _l2_normalize(np.sqrt(np.hstack(counts), dtype=np.float32))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
