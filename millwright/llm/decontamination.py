"""Detect and remove passages of training documents that overlap with benchmark items."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import reduce_segments
from millwright.llm.suffix_automaton import SuffixAutomaton
from millwright.llm.tasks import Columns, column, with_computed_columns
from millwright.llm.texts import (
    ALPHANUMERIC,
    Texts,
    merge_spans,
    remove_spans,
    tokenize_words,
)
from millwright.sources.workspace import ScratchTable

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCH_SCHEMA = f"word_spans {_SPANS_TYPE}, item_ids array<string>, longest_match long"
_RESULT_SCHEMA = f"n_words long, n_hit long, {_MATCH_SCHEMA}, kept_text binary"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 4 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Match documents against a benchmark with ``item_id`` and ``text`` columns, and remove the matching spans.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. A word
    sequence shared with an item is a hit if it has at least ``min_words`` words, or covers at least
    ``min_coverage`` of that item. These columns are added, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words inside a hit
    - ``word_spans``: the maximal runs of hit words, zero-based and end-exclusive
    - ``item_ids``: the distinct ids of items with a hit, sorted as strings
    - ``longest_match``: the length of the longest word sequence shared with an item, hit or not
    - ``kept_text``: the text with the spans removed; the surrounding separators are preserved

    A null text has no words and stays null. An item without words matches nothing, and a null item id
    becomes the empty string. All input rows are returned, including duplicates, even if the benchmark is empty.

    The automaton is broadcast and the texts are not shuffled. One automaton holds at most
    ``automaton_bytes`` of items, or a single longer item; a larger benchmark takes one pass per automaton.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    text = column(text_column)
    df = docs
    prev_matches = F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    prev_checkpoint = None
    for pass_index, (item_ids, texts) in enumerate(
        _iter_item_groups(benchmark, automaton_bytes)
    ):
        if pass_index:
            checkpoint = ScratchTable(df.drop("kept_text"))
            if prev_checkpoint:
                prev_checkpoint.drop()
            df = checkpoint.rows
            prev_matches = F.struct("word_spans", "item_ids", "longest_match")
            prev_checkpoint = checkpoint
        words = tokenize_words(
            Texts.of(pa.array(texts, pa.large_binary())), ALPHANUMERIC
        )
        automaton = SuffixAutomaton(
            item_ids, words, lambda length: min(min_words, ceil(min_coverage * length))
        )
        scan = partial(_scan, docs.sparkSession.sparkContext.broadcast(automaton))
        df = with_computed_columns(df, scan, _RESULT_SCHEMA, text, prev_matches)
    return df.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), text)
    )


def _iter_item_groups(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Yield the distinct benchmark items in groups of bounded size. Always yields at least one group."""
    items = (
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS name", "binary(text) AS text"
        )
        .dropna()
        .distinct()
    )
    item_ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        if item_ids and size + len(item_id) + len(text) > max_bytes:
            yield item_ids, texts
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size += len(item_id) + len(text)
    yield item_ids, texts


def _scan(automaton: Broadcast, values: pa.Array, earlier: pa.StructArray) -> Columns:
    """Merge one automaton's hits with those of earlier passes. ``kept_text`` is null for rows without hits."""
    texts = Texts.of(values)
    words = tokenize_words(texts, ALPHANUMERIC)
    match_lengths, occurrences = automaton.value.match(words)
    prev_spans, prev_item_ids, prev_longest = earlier.flatten()

    spans_by_row = defaultdict(list)
    ids_by_row = defaultdict(set)
    for row in np.flatnonzero(prev_spans.value_lengths().fill_null(0)).tolist():
        spans_by_row[row] += [
            (span["start"], span["end"]) for span in prev_spans[row].as_py()
        ]
        ids_by_row[row].update(prev_item_ids[row].as_py())
    rows = np.searchsorted(words.offsets, [end for end, _, _ in occurrences]) - 1
    for row, first_word, (end, length, item_ids) in zip(
        rows.tolist(), words.offsets[rows].tolist(), occurrences
    ):
        spans_by_row[row].append((end - length - first_word, end - first_word))
        ids_by_row[row] |= item_ids

    word_spans = [[]] * len(values)
    cleaned = [None] * len(values)
    for row, hits in spans_by_row.items():
        word_spans[row] = merge_spans(hits)
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        starts, ends = (
            words.starts[word_slice] - texts.offsets[row],
            words.ends[word_slice] - texts.offsets[row],
        )
        cleaned[row] = remove_spans(
            texts.text(row),
            [(starts[first], ends[last - 1]) for first, last in word_spans[row]],
        )
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": [
            sum(end - start for start, end in row_spans) for row_spans in word_spans
        ],
        "word_spans": word_spans,
        "item_ids": [sorted(ids_by_row.get(row, ())) for row in range(len(values))],
        "longest_match": np.maximum(
            reduce_segments(np.maximum, match_lengths, words.offsets),
            prev_longest.fill_null(0),
        ),
        "kept_text": cleaned,
    }
