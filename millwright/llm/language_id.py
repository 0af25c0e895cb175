"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A text is assigned the language whose tree would compress it best.

An n-gram is a context plus the next byte, encoded as an integer: a leading 1, then the bytes, oldest
first. So ``ngram >> 8`` is its context, and a sorted array of n-grams is a context tree in level order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import uint64_windows, find_in_sorted, reduce_segments
from millwright.llm.tasks import Columns, column, map_batches, with_computed_columns
from millwright.llm.texts import Texts, iter_batch_slices
from millwright.operators.skew import with_running_totals
from millwright.sources.workspace import ScratchTable

UNDETERMINED = "und"

# The leading 1 that marks the length of an n-gram of 0 to 7 bytes.
_LENGTH_MARKERS = np.array([1 << 8 * length for length in range(8)], np.int64)

# Each language's sample is split into this many slices for computing byte totals and n-gram counts.
_SAMPLE_SLICES = 256


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model of one language, with escape method C and full exclusion (Moffat, 1990)."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, longest_ngrams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build the tree from the counts of each position's longest n-gram, which also count towards its suffixes."""
        levels = []
        while len(longest_ngrams):
            levels.append((longest_ngrams, counts))
            has_context = longest_ngrams >= _LENGTH_MARKERS[2]
            longest_ngrams = _drop_oldest_byte(longest_ngrams[has_context])
            counts = counts[has_context]
        longest_ngrams, counts = map(np.concatenate, zip(*levels))
        ngrams, ngram_indices = np.unique(longest_ngrams, return_inverse=True)
        counts = np.bincount(ngram_indices, counts)
        contexts, context_indices, n_distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + n_distinct
        probs = counts / totals[context_indices]

        # After an escape, bytes seen in the context are excluded and the remaining probabilities are renormalized.
        # Escaping from the root falls back to a uniform distribution over all 256 bytes.
        has_context = ngrams >= _LENGTH_MARKERS[2]
        backoff_probs = np.full(len(ngrams), 1 / 256)
        backoff_probs[has_context] = probs[
            np.searchsorted(ngrams, _drop_oldest_byte(ngrams[has_context]))
        ]
        remaining_mass = 1 - np.bincount(context_indices, backoff_probs)
        escape_weights = (
            n_distinct / totals / np.where(remaining_mass > 0, remaining_mass, 1)
        )
        return cls(ngrams, -np.log2(probs), contexts, -np.log2(escape_weights))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            ngram_found, indices = find_in_sorted(self.grams, ngrams)
            bits[pending[ngram_found]] += self.gram_bits[indices]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
            context_found, indices = find_in_sorted(self.contexts, ngrams >> 8)
            bits[pending[context_found]] += self.escape_bits[indices]
            has_context = ngrams >= _LENGTH_MARKERS[2]
            bits[pending[~has_context]] += 8
            pending = pending[has_context]
            ngrams = _drop_oldest_byte(ngrams[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name, for contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits for each language (rows) and each whole text (columns)."""
        ngram_indices, ngrams = pd.factorize(
            _extract_longest_ngrams(texts, self.order), sort=True, size_hint=1 << 16
        )
        costs = (
            tree.code_lengths(ngrams)[ngram_indices] for tree in self.trees.values()
        )
        return np.array(
            [reduce_segments(np.add, cost, texts.offsets) for cost in costs]
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_documents: int = 2000,
    sample_bytes: int = 32 << 20,
    max_languages: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit one context tree per language on a sample of the rows with a language label and non-empty text.

    About ``sample_documents`` whole documents are sampled per language using a hash of id and text, and
    identical texts are deduplicated. The ``sample_bytes`` budget is split evenly across languages. This bounds
    the model size, at most ``order + 1`` n-grams per sampled byte. If no rows qualify, the model is empty.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6")
    labelled_df = docs.select(
        (
            F.pmod(F.xxhash64(column(id_column), column(text_column)), F.lit(1 << 52))
            / (1 << 52)
        ).alias("draw"),
        column(language_column).cast("string").alias("name"),
        column(text_column).alias("text"),
    ).where("name IS NOT NULL")
    doc_counts = sorted(labelled_df.groupBy("name").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    if not doc_counts:
        return LanguageModel(order, {})

    names = [name for name, _ in doc_counts]
    byte_budget = sample_bytes // len(names)
    sample_fraction = F.get(
        F.lit([min(1.0, sample_documents / n_docs) for _, n_docs in doc_counts]),
        "language",
    )
    candidates = ScratchTable(
        labelled_df.withColumn(
            "language", (F.array_position(F.lit(names), F.col("name")) - 1).cast("int")
        )
        .where(
            (F.col("draw") < sample_fraction)
            & F.octet_length("text").between(1, byte_budget)
        )
        .groupBy("language", "text")
        .agg(F.min(F.col("draw") / sample_fraction).alias("draw"))
        .withColumn("slice", F.floor(F.col("draw") * _SAMPLE_SLICES))
    )
    running_totals_df = with_running_totals(
        candidates.rows, ["language"], ["draw"], bytes="octet_length(text)"
    )
    sample_df = running_totals_df.where(F.col("running_bytes") <= byte_budget).select(
        "language", "text"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                texts = batch["text"].filter(languages == language)
                for chunk in iter_batch_slices(texts):
                    ngrams, counts = np.unique(
                        _extract_longest_ngrams(Texts.of(texts[chunk]), order),
                        return_counts=True,
                    )
                    yield {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "n": counts,
                    }

    counts_df = (
        map_batches(sample_df, count_ngrams, "language int, gram long, n long")
        .groupBy("language", "gram")
        .sum("n")
    )
    languages, ngrams, totals = (
        values.to_numpy() for values in counts_df.toArrow().columns
    )
    candidates.drop()
    trees = {
        names[language]: ContextTree.from_counts(
            ngrams[languages == language], totals[languages == language]
        )
        for language in np.unique(languages)
    }
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, replacing any with the same names.

    ``lang_pred`` is the language with the shortest code length for the whole text, with ties broken by name.
    ``score`` is its normalized likelihood, from 0 to 1. ``bits_per_byte`` measures the fit: 8 or more means
    that no known language compresses the text at all. A null text or one without letters gets ``und``, score 0
    and a null ``bits_per_byte``, as does every text if the model is empty. No shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(values: pa.Array) -> Columns:
        texts = Texts.of(values)
        local_model = broadcast_model.value
        bits = (
            local_model.code_lengths(texts)
            if local_model.trees
            else np.zeros((1, len(values)))
        )
        is_scorable = (texts.lengths > 0) & bool(local_model.trees)
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": np.array([*local_model.trees, UNDETERMINED], object)[
                np.where(is_scorable, bits.argmin(axis=0), -1)
            ],
            "score": is_scorable / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(texts.lengths, 1), mask=~is_scorable
            ),
        }

    text_with_letters = F.when(column(text_column).rlike(r"\p{L}"), column(text_column))
    return with_computed_columns(
        docs,
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
        text_with_letters,
    )


def _extract_longest_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with ``order`` bytes of context, or fewer at the start of a text."""
    windows = uint64_windows(np.concatenate([np.zeros(7, np.uint8), texts.data]), ">")[
        : len(texts.data)
    ]
    ngrams = _ngram_suffixes(windows.astype(np.int64), order + 1)
    for length in range(1, order + 1):
        prefix_ends = texts.offsets[:-1][texts.lengths >= length] + length - 1
        ngrams[prefix_ends] = _ngram_suffixes(ngrams[prefix_ends], length)
    return ngrams


def _ngram_suffixes(ngrams: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return ngrams & (_LENGTH_MARKERS[lengths] - 1) | _LENGTH_MARKERS[lengths]


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams without their oldest byte."""
    return _ngram_suffixes(
        ngrams, np.searchsorted(_LENGTH_MARKERS, ngrams, side="right") - 2
    )
