"""Prefilter for suffix sorting that excludes text guaranteed not to occur in any other document.

Each text window has an anchor: its minimum-hash substring of about two thirds the window length
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose
anchor occurs in only one document can't be a duplicate. Hash collisions can cause false positives,
but never false negatives.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    argsort_hashes,
    mixed,
    concat_ranges,
    run_offsets,
)
from millwright.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ColumnsByTopic,
    coalesce_batches,
)
from millwright.llm.tasks import Columns, map_batches
from millwright.llm.texts import Texts, iter_batch_slices
from millwright.sources.workspace import ScratchTable

_PHRASE_SCHEMA = (
    "id long, text_hash long, start long, content binary, digest binary, kin long"
)

# On average, one in this many anchors is a phrase boundary. Periodic text may have none, so length is also capped.
_ANCHORS_PER_PHRASE = 24
_MAX_PHRASE_WINDOWS = 4096

_UINT32_MAX = np.iinfo(np.uint32).max


class _Anchors(NamedTuple):
    """Positions, ranking hashes and fingerprints of a batch's anchors. ``lowest`` is each window's minimum hash."""

    places: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray
    lowest: np.ndarray


def find_candidate_phrases(
    texts: DataFrame, window: int, records: int, cleanup: ExitStack | None = None
) -> DataFrame:
    """Extract phrases covering every potentially duplicated window in ``texts`` (``id``, ``text_hash``, ``text``).

    Each phrase has a ``start`` offset in its text, its ``content`` and a content ``digest``. Boundaries
    come from content-defined chunking, so copies of a passage produce mostly identical phrases. Heavily
    overlapping phrases tend to share the locality key ``kin``. Each task handles about ``records`` anchors.

    Shared anchors are materialized first, so the anchor shuffle data is released before the texts are
    shuffled. That table is dropped when ``cleanup`` closes, or otherwise when the application ends.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    by_anchor = Exchange(
        max(1, ceil(2 * total_bytes / (window - _anchor_length(window) + 2) / records))
    )
    by_text = Exchange(max(1, ceil(total_bytes / (8 * records))))
    texts = texts.withColumn(
        "address", F.pmod(F.xxhash64("id", "text_hash"), F.lit(by_text.addresses))
    )

    anchors = map_batches(
        texts.select("address", "text"),
        partial(_send_anchors, by_anchor, window, records),
        MESSAGE_SCHEMA,
    )
    shared_anchors = ScratchTable(
        by_anchor.deliver(
            anchors, partial(_return_shared_anchors, by_text), MESSAGE_SCHEMA
        )
    )
    if cleanup:
        cleanup.callback(shared_anchors.drop)
    # Duplicate rows share a partition, so they can be deduplicated before it is loaded without an extra shuffle.
    deduped = (
        texts.repartition("address")
        .groupBy("address", "id", "text_hash")
        .agg(F.any_value("text").alias("text"))
    )
    return by_text.deliver(
        shared_anchors.rows,
        partial(_extract_phrases, by_anchor, window),
        _PHRASE_SCHEMA,
        beside=deduped,
    )


def _send_anchors(
    by_anchor: Exchange, window: int, records: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_anchor_batches() -> Iterator[tuple[np.ndarray, ...]]:
        row_offset = 0
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                texts = Texts.of(batch["text"][batch_slice])
                anchors = _find_anchors(texts, window)
                rows = np.searchsorted(texts.offsets, anchors.places, side="right") - 1
                yield _anchor_keys(anchors, by_anchor), batch["address"][
                    batch_slice
                ].to_numpy()[rows], rows + row_offset
                row_offset += len(texts.lengths)

    for keys, text_addresses, rows in coalesce_batches(iter_anchor_batches(), records):
        order = argsort_hashes(keys)
        order = order[run_offsets(keys[order], rows[order])[:-1]]
        keys = keys[order]
        text_addresses = text_addresses[order]
        # Two texts are enough to detect a shared anchor. Salt further occurrences so hot anchors don't cause skew.
        known_shared = np.zeros(len(keys), bool)
        known_shared[2:] = keys[2:] == keys[:-2]
        targets = keys >> np.uint64(32)
        targets[known_shared] = mixed(
            text_addresses[known_shared].view(np.uint64) + keys.sum()
        ) % np.uint64(by_anchor.addresses)
        yield by_anchor.send(targets, keys, text_addresses, known_shared)


def _return_shared_anchors(
    by_text: Exchange, _: int, mail: ColumnsByTopic
) -> Iterator[Columns]:
    keys, text_addresses, known_shared = mail[0]
    order = argsort_hashes(keys)
    counts = np.diff(run_offsets(keys[order]))
    shared_idx = order[np.repeat(counts > 1, counts) | known_shared[order]]
    yield by_text.send(text_addresses[shared_idx], keys[shared_idx])


def _extract_phrases(
    by_anchor: Exchange, window: int, _: int, mail: ColumnsByTopic, rows: pa.Table
) -> Iterator[Columns]:
    if not mail:
        return
    shared_keys = pd.Index(pd.unique(mail[0][0]))
    for batch in rows.to_batches():
        for batch_slice in iter_batch_slices(batch["text"]):
            texts = Texts.of(batch["text"][batch_slice])
            anchors = _find_anchors(texts, window)
            starts, ends, min_hashes = _find_phrase_spans(
                texts,
                anchors,
                shared_keys.get_indexer(_anchor_keys(anchors, by_anchor)) >= 0,
                window,
            )
            text_idx = np.searchsorted(texts.offsets, starts, side="right") - 1
            data = texts.data.tobytes()
            contents = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield {
                "id": batch["id"][batch_slice].take(text_idx),
                "text_hash": batch["text_hash"][batch_slice].take(text_idx),
                "start": starts - texts.offsets[text_idx],
                "content": contents,
                "digest": [
                    blake2b(content, digest_size=16).digest() for content in contents
                ],
                "kin": min_hashes,
            }


def _find_phrase_spans(
    texts: Texts, anchors: _Anchors, is_shared: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split runs of windows with a shared anchor into phrases, and return their starts, ends and minimum hashes."""
    hashes_per_window = window - _anchor_length(window) + 1
    shared_hashes = np.full(
        len(anchors.lowest) + hashes_per_window - 1, _UINT32_MAX, np.uint32
    )
    shared_hashes[anchors.places[is_shared]] = anchors.hashes[is_shared]
    is_candidate = np.zeros(len(texts.data), bool)
    is_candidate[: len(anchors.lowest)] = (
        _sliding_extreme(np.minimum, shared_hashes, hashes_per_window) == anchors.lowest
    )
    tail_lengths = np.minimum(texts.lengths, window - 1)
    is_candidate[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False

    split_points = anchors.places[anchors.fingerprints % _ANCHORS_PER_PHRASE == 0]
    boundaries = np.union1d(
        run_offsets(is_candidate),
        split_points[np.diff(split_points, prepend=-window) >= window],
    )
    is_candidate_run = is_candidate[boundaries[:-1]]
    n_chunks = -(-np.diff(boundaries)[is_candidate_run] // _MAX_PHRASE_WINDOWS)
    starts = np.repeat(
        boundaries[:-1][is_candidate_run], n_chunks
    ) + _MAX_PHRASE_WINDOWS * concat_ranges(0, n_chunks)
    ends = np.minimum(
        starts + _MAX_PHRASE_WINDOWS,
        np.repeat(boundaries[1:][is_candidate_run], n_chunks),
    )
    min_hashes = np.minimum.reduceat(
        np.append(anchors.lowest, np.uint32(0)), np.column_stack([starts, ends]).ravel()
    )[::2]
    return starts, ends + window - 1, min_hashes.astype(np.int64)


def _anchor_length(window: int) -> int:
    return max(1, window * 2 // 3)


def _find_anchors(texts: Texts, window: int) -> _Anchors:
    """Find every position with the minimum hash of some window, including ties. Windows may cross text boundaries."""
    length = _anchor_length(window)
    hashes_per_window = window - length + 1
    hashes, covered = texts.data.astype(np.uint32), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint32(0x9E3779B1 + 2 * covered**3 & _UINT32_MAX)
            + hashes[step:]
        )
        covered += step
    hashes *= np.uint32(0x85EBCA6B)
    min_hashes = _sliding_extreme(np.minimum, hashes, hashes_per_window)
    if not len(min_hashes):
        return _Anchors(
            np.zeros(0, np.int64), min_hashes, np.zeros(0, np.uint64), min_hashes
        )
    positions = np.flatnonzero(
        _sliding_extreme(
            np.maximum, np.pad(min_hashes, hashes_per_window - 1), hashes_per_window
        )
        == hashes
    )

    limbs = uint64_windows(texts.data)
    fingerprints = np.zeros(len(positions), np.uint64)
    for offset in range(0, length, 8):
        limb = limbs[positions + offset] << np.uint64(8 * max(0, offset + 8 - length))
        fingerprints = (
            fingerprints ^ fingerprints >> np.uint64(32)
        ) * GOLDEN_RATIO_64 + limb
    return _Anchors(positions, hashes[positions], mixed(fingerprints), min_hashes)


def _anchor_keys(anchors: _Anchors, by_anchor: Exchange) -> np.ndarray:
    """Reduce fingerprints to a partition address plus 32 bits, enough to keep collisions rare within a partition."""
    return anchors.fingerprints % np.uint64(by_anchor.addresses << 32)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
