"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Texts are tokenized on ASCII whitespace, ignoring ASCII case, and each gets one end token.
Start tokens pad the context of a text's first words. N-grams are not pruned.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    GOLDEN_RATIO_64,
    argsort_hashes,
    mixed,
    lengths_to_offsets,
    reduce_segments,
    concat_ranges,
    run_offsets,
)
from millwright.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ColumnsByTopic,
    coalesce_batches,
)
from millwright.llm.hash_arrays import (
    HashArrays,
    KeySpace,
    distribute_to_executors,
    store_shards,
)
from millwright.llm.tasks import (
    Columns,
    column,
    map_batches,
    temp_column_name,
    with_computed_columns,
)
from millwright.llm.texts import Texts, iter_batch_slices, tokenize_words
from millwright.sources.filesystem import read_marker, write_marker
from millwright.sources.workspace import create_scratch_folder

_START, _END = np.uint64(1), np.uint64(2)

# Statistics stored per n-gram. As an event: its raw count and its adjusted count, which below the highest order
# is the continuation count (the number of distinct preceding tokens). As a context: the total adjusted count of
# the n-grams that extend it, and the mass that discounting reserves from them for backoff.
_STATISTICS = 4
_COUNT, _ADJUSTED, _TOTAL, _RESERVED = range(_STATISTICS)

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Estimate used only to size the shards; it does not affect correctness.
_BYTES_PER_TOKEN = 6
_RECORDS_PER_SEND = 1 << 20

_DESCRIPTION = "model.json"
_SHARDS = "shard long, file binary, kinds long, tokens long, adjusted long, n1 long, n2 long, n3 long, n4 long"


@dataclass(frozen=True)
class NgramOrder:
    """One order of the model: its lookup table, discounts, distinct n-gram count (``kinds``) and summed statistics."""

    table: HashArrays
    discounts: tuple[float, ...]
    kinds: int
    tokens: int
    adjusted: int
    reserved: float

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts, counts.astype(np.int64), mode="clip")


class _TokenizedBatch(NamedTuple):
    """Hashes of the n-grams ending at each position, by order. Start tokens occupy positions but are not predicted."""

    grams: list[np.ndarray]
    predicted: np.ndarray
    offsets: np.ndarray


def fit_ngrams(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shards: int | None = None,
    text_column: str = "text",
) -> list[NgramOrder]:
    """Fit the model on all texts and return one ``NgramOrder`` per order, starting with unigrams.

    The model is saved to ``folder`` for ``load_ngrams``, or by default to scratch space that lasts for the lifetime
    of the application. Null text is treated as empty, duplicate rows are each counted, and empty input produces a
    model with an empty vocabulary.

    Orders are fitted from highest to lowest, each with one scan and one shuffle. Counts are pre-aggregated map-side
    and every statistic is keyed by its own n-gram, so frequent words and contexts do not create hot keys.
    """
    if order < 1:
        raise ValueError("The order must be positive")
    texts = docs.select(column(text_column).alias("text"))
    if shards:
        space = KeySpace(shards)
    else:
        n_rows, n_bytes = texts.selectExpr(
            "count(*)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        space = KeySpace.for_entries(n_rows + n_bytes // _BYTES_PER_TOKEN)
    folder = folder or create_scratch_folder(docs.sparkSession)

    orders: list[NgramOrder] = []
    for length in range(order, 0, -1):
        count_ngrams = partial(
            _count, space, order, length, orders[0] if orders else None
        )
        shard_files = Exchange(space.shards).deliver(
            map_batches(texts, count_ngrams, MESSAGE_SCHEMA),
            partial(_shard, space),
            _SHARDS,
        )
        orders.insert(
            0,
            _write_order_shards(
                shard_files, space, f"{folder}/{length}-grams{temp_column_name()}"
            ),
        )
    metadata = [
        vars(ngram_order)
        | {
            "table": [
                ngram_order.table.location.rpartition("/")[2],
                space.shards,
                sorted(ngram_order.table.present),
            ]
        }
        for ngram_order in orders
    ]
    write_marker(docs.sparkSession, f"{folder}/{_DESCRIPTION}", json.dumps(metadata))
    return orders


def load_ngrams(spark: SparkSession, folder: str) -> list[NgramOrder]:
    """Load the latest complete model that ``fit_ngrams`` saved to ``folder``."""
    metadata_json = read_marker(spark, f"{folder}/{_DESCRIPTION}")
    orders = []
    if metadata_json is None:
        raise FileNotFoundError(f"No n-gram model is stored in {folder}")
    for order_metadata in json.loads(metadata_json):
        name, shards, shard_ids = order_metadata.pop("table")
        location = distribute_to_executors(spark, f"{folder}/{name}")
        orders.append(
            NgramOrder(
                HashArrays(
                    KeySpace(shards), _STATISTICS, location, frozenset(shard_ids)
                ),
                **order_metadata,
            )
        )
    return orders


def score_texts(
    docs: DataFrame, model: list[NgramOrder], text_column: str = "text"
) -> DataFrame:
    """Score each text in full without a shuffle, adding or replacing these columns:

    - ``n_tokens`` and ``n_known``: the token count, and how many of those tokens were seen in training
    - ``score`` and ``perplexity``: the log10 probability under the model, and the per-token perplexity
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline, which the model should beat

    Out-of-vocabulary words share one vocabulary entry. Null or empty text consists of only the end token.
    If the model was fitted on empty input, every score is 0.
    """
    unigrams = model[0]

    def score_batch(values: pa.Array) -> Columns:
        tokens = _tokenize(Texts.of(values), len(model), len(model))
        probs = np.full(len(tokens.predicted), 1 / (unigrams.kinds + 1))
        context_total = unigrams.adjusted
        backoff_mass = unigrams.reserved
        for ngram_order, ngrams in zip(model, tokens.grams):
            stats = ngram_order.table.lookup(ngrams)
            discounted_counts = stats[:, _ADJUSTED] - ngram_order.discount(
                stats[:, _ADJUSTED]
            )
            np.divide(
                discounted_counts + backoff_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
            context_total = np.roll(stats[:, _TOTAL], 1)
            backoff_mass = np.roll(stats[:, _RESERVED], 1)
            if ngram_order is unigrams:
                unigram_counts = stats[:, _COUNT]

        def sum_per_text(per_token: np.ndarray) -> np.ndarray:
            return reduce_segments(np.add, per_token * tokens.predicted, tokens.offsets)

        n_tokens = sum_per_text(np.int64(1))
        log_probs = sum_per_text(np.log10(probs))
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text((unigram_counts > 0).astype(np.int64)),
            "score": log_probs,
            "perplexity": 10 ** (-log_probs / n_tokens),
            "base_score": sum_per_text(
                np.log10((unigram_counts + 1) / (unigrams.tokens + unigrams.kinds + 1))
            ),
        }

    schema = "n_tokens long, n_known long, score double, perplexity double, base_score double"
    return with_computed_columns(docs, score_batch, schema, column(text_column))


def _tokenize(texts: Texts, order: int, max_length: int) -> _TokenizedBatch:
    words = tokenize_words(texts)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(word_counts + order)
    tokens = np.full(offsets[-1], _START)
    tokens[concat_ranges(offsets[:-1] + order - 1, word_counts)] = words.hashes
    tokens[offsets[1:] - 1] = _END
    ngrams = [mixed(tokens)]
    while len(ngrams) < max_length:
        ngrams.append(mixed(np.roll(ngrams[-1], 1) * GOLDEN_RATIO_64 + tokens))
    return _TokenizedBatch(ngrams, tokens != _START, offsets)


def _compute_ngram_contributions(
    tokens: _TokenizedBatch, length: int, above: NgramOrder | None
) -> tuple[np.ndarray, ...]:
    """Return a batch's n-grams of the given length and their contributions to the four statistics.

    The statistics are sums over the distinct n-grams of the next higher order. Those are stored as hashes,
    so their prefixes and suffixes cannot be recovered. Instead, each occurrence in the text contributes with
    weight 1 / count. The highest order needs only counts, so only its n-grams are returned.
    """
    if above is None:
        return (tokens.grams[length - 1][tokens.predicted],)
    higher_order_stats = above.table.lookup(tokens.grams[length])
    weights = tokens.predicted / np.maximum(higher_order_stats[:, _COUNT], 1)
    adjusted = higher_order_stats[:, _ADJUSTED]
    contributions = [
        tokens.predicted,
        weights,
        np.roll(weights * adjusted, -1),
        np.roll(weights * above.discount(adjusted), -1),
    ]
    is_used = tokens.predicted | np.roll(tokens.predicted, -1)
    return tokens.grams[length - 1][is_used], *(
        values.astype(np.float32)[is_used] for values in contributions
    )


def _count(
    space: KeySpace,
    order: int,
    length: int,
    above: NgramOrder | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    text_batches = (
        Texts.of(batch["text"][row_slice])
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    )
    ngram_batches = (
        _compute_ngram_contributions(
            _tokenize(texts, order, min(order, length + 1)), length, above
        )
        for texts in text_batches
    )
    for ngrams, *contributions in coalesce_batches(ngram_batches, _RECORDS_PER_SEND):
        keys, sums = _sum_by_key(
            space.keys(ngrams), contributions or [np.ones(len(ngrams), np.float32)]
        )
        sums = [
            next(sums).astype(np.int64),
            *(values.astype(np.float32) for values in sums),
        ]
        yield Exchange(space.shards).send(space.shard_of(keys), keys, *sums)


def _shard(space: KeySpace, number: int, mail: ColumnsByTopic) -> Iterator[Columns]:
    keys, *contributions = mail.pop(0)
    keys, sums = _sum_by_key(keys, contributions)
    stats = np.zeros((len(keys), _STATISTICS))
    for stat_index, values in enumerate(sums):
        stats[:, stat_index] = (
            values.astype(np.float32) if stat_index == _RESERVED else np.rint(values)
        )
    if len(contributions) == 1:
        stats[:, _ADJUSTED] = stats[:, _COUNT]
    counts_of_counts = np.bincount(
        np.minimum(stats[:, _ADJUSTED], 5).astype(np.int64), minlength=6
    )
    yield {
        "shard": [number],
        "file": [space.shard_file(keys, stats)],
        "tokens": [int(stats[:, _COUNT].sum())],
        "adjusted": [int(stats[:, _ADJUSTED].sum())],
        "kinds": [counts_of_counts[1:].sum()],
        **{f"n{count}": [counts_of_counts[count]] for count in range(1, 5)},
    }


def _write_order_shards(
    shard_files: DataFrame, space: KeySpace, folder: str
) -> NgramOrder:
    """Write the shards of one order, collecting their totals as observed metrics during the write."""
    observation = Observation()
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in shard_files.columns[2:]
    ]
    shard_ids = F.expr("array_join(collect_list(string(shard)), ' ') AS shards")
    location = store_shards(shard_files.observe(observation, shard_ids, *sums), folder)
    totals = observation.get
    n1, n2, n3, n4 = (totals[f"n{count}"] for count in range(1, 5))
    discounts = _estimate_discounts([n1, n2, n3, n4])
    backoff_mass = float(np.dot(discounts[1:], [n1, n2, totals["kinds"] - n1 - n2]))
    table = HashArrays(
        space, _STATISTICS, location, frozenset(map(int, totals["shards"].split()))
    )
    return NgramOrder(
        table,
        discounts,
        totals["kinds"],
        totals["tokens"],
        totals["adjusted"],
        backoff_mass,
    )


def _sum_by_key(
    keys: np.ndarray, value_arrays: list[np.ndarray]
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sorted distinct keys and the per-key sums of each value array."""
    sort_order = argsort_hashes(keys)
    keys = keys[sort_order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], (
        np.add.reduceat(values[sort_order].astype(np.float64), starts)
        for values in value_arrays
    )


def _estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        n - (n + 1) * base * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS
