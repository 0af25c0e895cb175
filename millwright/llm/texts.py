"""Flat-array representations of text batches and their words, avoiding a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

# Process roughly this many bytes of text at a time so the working arrays fit in the CPU cache.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 2048

# Byte translation tables. Non-ASCII bytes always count as word bytes, so multi-byte characters are never split.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


class Words(NamedTuple):
    """The words of a batch, in order. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_batch_slices(column: pa.Array) -> Iterator[slice]:
    """Yield slices that divide a text column into batches of bounded size, without splitting any text."""
    offsets = Texts.of(column).offsets
    for _, batch_slice in runs(
        offsets[:-1] // BATCH_BYTES + np.arange(len(column)) // BATCH_ROWS
    ):
        yield batch_slice


def tokenize_words(texts: Texts, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split texts into maximal runs of word bytes, each with an ASCII case-insensitive 64-bit hash."""
    raw = texts.data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = _hash_byte_strings(
        np.frombuffer(raw.lower(), np.uint8), starts, ends - starts
    )
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def _hash_byte_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte strings in 8-byte blocks. Most words fit in a single block."""
    blocks = uint64_windows(data)
    hashes = (
        mixed(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    word_ids = np.repeat(long_words, tail_counts)
    tail_blocks = (
        blocks[starts[word_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mixed(mixed(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove byte ranges from a text. The ranges must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
