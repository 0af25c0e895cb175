"""Word shingle sets, with MinHash signatures and exact Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from millwright.llm.arrays import (
    GOLDEN_RATIO_64,
    mixed,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    concat_ranges,
    run_offsets,
)
from millwright.llm.texts import Texts, tokenize_words

NUM_SAMPLES = 128

# When sizing blocks, this many shingles add one unit to a set's weight.
SHINGLES_PER_WEIGHT = 1024

# Each MinHash sample has an XOR mask and an odd multiplier, which together permute the 32-bit values.
_MASKS, _FACTORS = (
    mixed(np.arange(1, 2 * NUM_SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | 1
).reshape(2, NUM_SAMPLES)

_CELLS_PER_PRODUCT = 1 << 21


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text. The set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
        words = tokenize_words(texts)
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        starts = lengths_to_offsets(n_words + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes
        rolling_hashes = padded
        for shift in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
        hashes = mixed(rolling_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for segment in np.split(hashes, offsets[1:-1]):
            segment.sort()
        distinct_idx = run_offsets(hashes, segment_ids(offsets))[:-1]
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit values per set. Equal sets have equal digests."""
        sums = [
            reduce_segments(np.add, hashes, self.offsets)
            for hashes in (self.hashes, mixed(self.hashes))
        ]
        return np.column_stack(sums)

    def samples(self) -> np.ndarray:
        """Return a MinHash signature of ``NUM_SAMPLES`` values per set.

        Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
        """
        tokens = self.hashes.astype(np.uint32)
        min_hashes = [
            reduce_segments(np.minimum, (tokens ^ mask) * factor, self.offsets)
            for mask, factor in zip(_MASKS, _FACTORS)
        ]
        return np.column_stack(min_hashes)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities of the left and right sets. All sets must be non-empty."""
        intersection_sizes = self.overlaps(left, right)
        return intersection_sizes / (
            self.sizes[left, None] + self.sizes[right] - intersection_sizes
        )

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Compute the pairwise intersection sizes of the left and right sets by matrix multiplication."""
        tokens, _ = pd.factorize(self.hashes)
        is_shared = np.bincount(tokens) > 1
        rows = segment_ids(self.offsets)[is_shared[tokens]]
        columns = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
        sizes = self.sizes
        intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
        n_shared = is_shared.sum()
        chunk_size = max(1, _CELLS_PER_PRODUCT // len(sizes))
        for start in range(0, n_shared, chunk_size):
            incidence = np.zeros(
                (len(sizes), min(chunk_size, n_shared - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return intersection_sizes
