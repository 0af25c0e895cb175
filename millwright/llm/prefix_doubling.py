"""Distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

The text is stored in numbered blocks. Each position has a rank that identifies its suffix array interval:
two positions share a rank if and only if their suffixes match on the first ``length`` bytes. Each step pairs
every rank with the one up to ``length`` bytes ahead, then shuffles, sorts and re-ranks the pairs. A suffix
that is the only one in its interval gets rank 0 and is discarded from later steps.

Pairs are hash-partitioned rather than range-partitioned, so a common prefix cannot skew one sort task.
The intervals are exact but not numbered in lexicographic order, which duplicate detection does not require.

A step's pairs are several times larger than the text, so they are ranked in hash-partitioned waves, and the
responses are returned to their blocks in waves too. Each wave's shuffle files are freed before the next starts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millwright.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    argsort_hashes,
    mixed,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    unpack,
)
from millwright.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ColumnsByTopic,
    coalesce_batches,
)
from millwright.llm.tasks import Columns, map_batches, map_groups
from millwright.sources.workspace import ScratchTable, BatchedScratchTable

# Initial ranks are the raw text bytes; this is the most that fit in one rank.
_MAX_SEED_BYTES = 7

# A position is a block ID followed by this many bits of block offset. A rank is likewise prefixed by its partition ID.
_PLACE_BITS = 32

# With this many waves per shuffle hop, one wave uses about as much disk as a step's responses.
# Each additional wave would require another scan of all ranks.
_WAVES_PER_HOP = 3

# A wave with fewer than this many blocks' worth of pairs saves too little disk to justify the job overhead.
_BLOCKS_PER_WAVE = 48

_PAIRS_PER_SENDING = 1 << 19

_BLOCKS = "address long, pairs binary, copies binary, layout binary, digests binary"
_REPEATS = "digest binary, start long, end long"


def find_duplicate_spans(
    phrases: DataFrame,
    n_blocks: int,
    window: int,
    release: Callable[[], None] | None = None,
) -> BatchedScratchTable:
    """Find the byte ranges of each phrase covered by a window that also occurs in a phrase with a smaller ID.

    ``phrases`` must have ``digest``, ``id``, ``content``, ``kin`` and an ``address`` less than ``n_blocks``. Output
    ranges (``digest``, ``start``, ``end``) may overlap. Each step's ranks are materialised, then dropped once their
    pairs are ranked. ``release`` is called immediately after the last read of ``phrases``.
    """
    lengths = [window, (window + 1) // 2]
    while lengths[-1] > _MAX_SEED_BYTES:
        lengths.append((lengths[-1] + 1) // 2)
    n_hops = Exchange(ceil(n_blocks / 2 / _WAVES_PER_HOP)).hops
    n_waves = min(ceil(n_blocks / _BLOCKS_PER_WAVE), _WAVES_PER_HOP * n_hops)
    block_exchange = Exchange(n_blocks)
    pair_exchange = Exchange(ceil(n_blocks / 2 / n_waves))
    step = None
    for next_length, length in pairwise(lengths):
        step = _Step(
            block_exchange,
            pair_exchange,
            n_waves,
            length,
            next_length,
            window,
            is_first=length == lengths[-1],
            following=step,
        )

    state = ScratchTable(
        map_groups([phrases], "address", partial(_build_block, step), _BLOCKS)
    )
    if release:
        release()
    while step:
        state, step = step.run(state), step.following
    return state


def _build_block(step: "_Step", address: int, phrases: pa.Table) -> Iterator[Columns]:
    """Concatenate phrases with one padding position after each, sorting similar ones together to aid compression."""
    phrases = phrases.sort_by([("kin", "ascending"), ("digest", "ascending")])
    contents = phrases["content"].to_pylist()
    sizes = np.array([len(content) for content in contents])
    layout = pack(sizes, phrases["id"].to_numpy())
    digests = b"".join(phrases["digest"].to_pylist())
    pair_columns = step.paired(
        lengths_to_offsets(sizes + 1)[:-1],
        sizes,
        np.frombuffer(b"".join(contents), np.uint8),
        layout,
    )
    yield {
        "address": [address],
        **pair_columns,
        "layout": [layout],
        "digests": [digests],
    }


@dataclass(frozen=True)
class _Step:
    """Extends ranks from ``length`` to ``longer`` bytes. The last step finds each interval's minimum ID instead."""

    by_block: Exchange
    by_pair: Exchange
    waves: int
    length: int
    longer: int
    window: int
    is_first: bool
    following: "_Step | None"

    @property
    def is_last(self) -> bool:
        return self.following is None

    @property
    def offset(self) -> int:
        return self.longer - self.length

    def run(self, state: ScratchTable | BatchedScratchTable) -> BatchedScratchTable:
        """Replace the stored blocks with the next step's blocks, or with the duplicate spans in the last step."""
        pairs = state.rows.select("address", "pairs")
        responses = BatchedScratchTable(
            self.by_pair.deliver(
                map_batches(pairs, partial(self.send_pairs, wave), MESSAGE_SCHEMA),
                partial(self.rank_pairs, wave),
                MESSAGE_SCHEMA,
            )
            for wave in range(self.waves)
        )
        block_metadata = ScratchTable(state.rows.drop("pairs"))
        state.drop()
        handler, schema = (
            (self.find_repeats, _REPEATS)
            if self.is_last
            else (self.keep_ranks, _BLOCKS)
        )
        wave_filters = (
            self.by_block.wave(wave, self.waves) for wave in range(self.waves)
        )
        next_state = BatchedScratchTable(
            self.by_block.deliver(
                responses.rows.filter(in_wave),
                handler,
                schema,
                block_metadata.rows.filter(in_wave),
            )
            for in_wave in wave_filters
        )
        responses.drop()
        block_metadata.drop()
        return next_state

    def paired(
        self, starts: np.ndarray, sizes: np.ndarray, values: np.ndarray, layout: bytes
    ) -> Columns:
        """Build a block's ``pairs`` and ``copies`` columns from its runs of ranks, or of text in the first step.

        Pairs are deduplicated within the block. Each distinct pair is marked for sending once, tagged with a duplicate
        flag, or with its minimum ID in the last step. ``copies`` holds the runs of positions with duplicate pairs.
        """
        pair_counts = sizes - (self.longer - 1 if self.is_first else self.offset)
        local_positions = concat_ranges(starts, pair_counts)
        indices = concat_ranges(lengths_to_offsets(sizes)[:-1], pair_counts)
        ranks = self._ranks_in(values)
        order, group_offsets, _ = _group_equal_pairs(
            ranks[indices], ranks[indices + self.offset]
        )
        representatives = order[group_offsets[:-1]]
        counts = np.diff(group_offsets)

        tags = np.zeros(len(values), np.int64 if self.is_last else bool)
        if self.is_last:
            tags[indices] = _ids_by_position(layout)[local_positions]
            ids = tags[indices[order]]
            min_ids = np.minimum.reduceat(ids, group_offsets[:-1])
            min_id_indices = np.flatnonzero(ids == np.repeat(min_ids, counts))
            representatives = order[
                min_id_indices[np.searchsorted(min_id_indices, group_offsets[:-1])]
            ]
        else:
            tags[indices[representatives]] = counts > 1
        distances = np.empty_like(local_positions)
        distances[order] = np.repeat(local_positions[representatives], counts)
        np.subtract(local_positions, distances, out=distances)

        send_mask = np.zeros(len(values), bool)
        send_mask[indices] = distances == 0
        if not self.is_first:
            values = values * (send_mask | np.roll(send_mask, self.offset))
        run_bounds = run_offsets(
            distances, local_positions - np.arange(len(local_positions))
        )
        is_copy = distances[run_bounds[:-1]] != 0
        run_starts = run_bounds[:-1][is_copy]
        return {
            "pairs": [pack(starts, sizes, values, send_mask, tags)],
            "copies": [
                pack(
                    local_positions[run_starts],
                    np.diff(run_bounds)[is_copy],
                    distances[run_starts],
                )
            ],
        }

    def send_pairs(
        self, wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Send one wave's pairs, coalescing multiple blocks to avoid small messages."""
        pair_batches = (
            self._share(wave, address.as_py(), pairs.as_py())
            for batch in batches
            for address, pairs in zip(*batch.columns)
        )
        for positions, *columns in coalesce_batches(pair_batches, _PAIRS_PER_SENDING):
            order = np.argsort(positions, kind="stable")
            partition_ids, *columns = (values[order] for values in columns)
            yield self.by_pair.send(partition_ids, positions[order], *columns)

    def _share(self, wave: int, address: int, packed: bytes) -> tuple[np.ndarray, ...]:
        """Return a block's positions, partition IDs, tags and pairs for one wave."""
        starts, sizes, values, send_mask, tags = unpack(packed)
        ranks = self._ranks_in(values)
        offsets = lengths_to_offsets(sizes)
        partition_ids = _hash_partition_pairs(
            ranks[: -self.offset],
            ranks[self.offset :],
            self.waves * self.by_pair.addresses,
        )
        partition_ids -= np.uint64(wave * self.by_pair.addresses)
        indices = np.flatnonzero(
            (partition_ids < self.by_pair.addresses) & send_mask[: -self.offset]
        )
        positions = indices + np.repeat(
            starts - offsets[:-1], np.diff(np.searchsorted(indices, offsets))
        )
        if self.is_first:
            # Shuffle the first step's pairs as the raw text they cover, which compresses better.
            pairs = [
                sliding_window_view(values, self.longer)[indices]
                .view(f"V{self.longer}")
                .ravel()
            ]
        else:
            pairs = [ranks[indices], ranks[indices + self.offset]]
        return (
            positions + (address << _PLACE_BITS),
            partition_ids[indices],
            tags[indices],
            *pairs,
        )

    def rank_pairs(
        self, wave: int, address: int, messages: ColumnsByTopic
    ) -> Iterator[Columns]:
        """Sort one partition of pairs and send the new rank of each non-unique pair back to its block."""
        positions, tags, *pairs = messages.pop(0)
        order, group_offsets, _ = _group_equal_pairs(*self._ranks_of(pairs))
        counts = np.diff(group_offsets)
        responses = np.empty_like(positions)
        if self.is_last:
            responses[order] = np.repeat(
                np.minimum.reduceat(tags[order], group_offsets[:-1]), counts
            )
            send_indices = np.flatnonzero(responses < tags)
        else:
            is_duplicate = (counts > 1) | tags[order[group_offsets[:-1]]]
            partition_id = wave * self.by_pair.addresses + address
            responses[order] = np.repeat(
                (np.cumsum(is_duplicate) + (partition_id << _PLACE_BITS))
                * is_duplicate,
                counts,
            )
            send_indices = np.flatnonzero(responses)
        # Sort by position, since ascending values are delta-encoded when packed.
        send_indices = send_indices[np.argsort(positions[send_indices], kind="stable")]
        yield self.by_block.send(
            positions[send_indices] >> _PLACE_BITS,
            positions[send_indices],
            responses[send_indices],
        )

    def keep_ranks(
        self, address: int, messages: ColumnsByTopic, block: pa.Table
    ) -> Iterator[Columns]:
        """Update a block's ranks, keeping only runs of non-unique suffixes long enough to contain a window."""
        if not messages:
            return
        local_positions, responses, copy_positions, source_positions = _read_responses(
            messages, block
        )
        ranks = np.zeros(
            max(local_positions.max(), copy_positions.max(initial=0)) + 1, np.uint64
        )
        ranks[local_positions] = responses
        ranks[copy_positions] = ranks[source_positions]
        starts, sizes = _find_marked_runs(ranks > 0, self.window - self.longer + 1)
        if len(starts):
            layout = block["layout"][0].as_py()
            digests = block["digests"][0].as_py()
            pair_columns = self.following.paired(
                starts, sizes, ranks[concat_ranges(starts, sizes)], layout
            )
            yield {
                "address": [address],
                **pair_columns,
                "layout": [layout],
                "digests": [digests],
            }

    def find_repeats(
        self, _: int, messages: ColumnsByTopic, block: pa.Table
    ) -> Iterator[Columns]:
        """Yield phrase-relative byte ranges for the block's windows whose interval also contains a smaller ID."""
        layout = block["layout"][0].as_py()
        local_positions, responses, copy_positions, source_positions = _read_responses(
            messages, block
        )
        ids = _ids_by_position(layout)
        min_ids = ids.copy()
        min_ids[local_positions] = responses
        min_ids[copy_positions] = min_ids[source_positions]
        starts, sizes = _find_marked_runs(min_ids < ids, 1)

        offsets = lengths_to_offsets(unpack(layout)[0] + 1)
        phrase_indices = np.searchsorted(offsets, starts, side="right") - 1
        digests = np.frombuffer(block["digests"][0].as_py(), np.uint8).reshape(
            len(offsets) - 1, -1
        )
        starts -= offsets[phrase_indices]
        yield {
            "digest": list(map(bytes, digests[phrase_indices])),
            "start": starts,
            "end": starts + sizes + self.window - 1,
        }

    def _ranks_in(self, values: np.ndarray) -> np.ndarray:
        """Return the rank at each index of a block's values. In the first step, this is the next ``length`` bytes."""
        return (
            uint64_windows(values) & np.uint64((1 << 8 * self.length) - 1)
            if self.is_first
            else values
        )

    def _ranks_of(self, pairs: list[np.ndarray]) -> list[np.ndarray]:
        """Return the two ranks of each pair. In the first step, these are its first and last ``length`` bytes."""
        if not self.is_first:
            return pairs
        words = uint64_windows(pairs[0].view(np.uint8))
        mask = np.uint64((1 << 8 * self.length) - 1)
        return [words[start :: self.longer] & mask for start in (0, self.offset)]


def _hash_partition_pairs(
    first: np.ndarray, second: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return each pair's partition ID. Every wave rehashes all pairs, so the hash is cheap and computed in place."""
    hashes = first * GOLDEN_RATIO_64
    hashes ^= second
    hashes *= GOLDEN_RATIO_64
    hashes >>= np.uint64(32)
    hashes *= np.uint64(n_partitions)
    hashes >>= np.uint64(32)
    return hashes


def _group_equal_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a stable sort order that groups equal pairs, the group offsets, and each pair's hash."""
    hashes = mixed(mixed(first) * GOLDEN_RATIO_64 + second)
    order = argsort_hashes(hashes)
    group_offsets = run_offsets(first[order], second[order])
    if not np.diff(hashes[order[group_offsets[:-1]]]).all():
        # A hash collision can interleave distinct pairs, so fall back to sorting by value.
        order = np.lexsort((second, first))
        group_offsets = run_offsets(first[order], second[order])
    return order, group_offsets, hashes


def _read_responses(
    messages: ColumnsByTopic, block: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the block-local response positions, the responses, the copy positions and their source positions."""
    positions, responses = messages.get(0, [np.zeros(0, np.int64)] * 2)
    run_starts, sizes, distances = unpack(block["copies"][0].as_py())
    copy_positions = concat_ranges(run_starts, sizes)
    return (
        positions & (1 << _PLACE_BITS) - 1,
        responses,
        copy_positions,
        copy_positions - np.repeat(distances, sizes),
    )


def _find_marked_runs(
    mask: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values in ``mask`` that are at least ``min_length`` long."""
    run_bounds = run_offsets(mask)
    is_selected = mask[run_bounds[:-1]] & (np.diff(run_bounds) >= min_length)
    return run_bounds[:-1][is_selected], np.diff(run_bounds)[is_selected]


def _ids_by_position(layout: bytes) -> np.ndarray:
    sizes, ids = unpack(layout)
    return np.repeat(ids, sizes + 1)
