"""NumPy helpers that the corpus operators use inside tasks."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Ahead of each packed array: type code, whether it is sorted, bytes per value, least value, length, compressed size.
_HEADER = struct.Struct("<c?BQII")
_CODEC = pa.Codec("zstd", 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive segments starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of the values. An empty segment gives zero."""
    filled = offsets[1:] > offsets[:-1]
    reduced = operation.reduceat(values, offsets[:-1][filled])
    result = np.zeros(len(filled), reduced.dtype)
    result[filled] = reduced
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edge)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal integers, as its value and its place."""
    offsets = run_offsets(values).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(values[start]), slice(start, end)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of evenly spread 64-bit values, at about half the cost.

    Sorting values is much faster than sorting indices, so each index rides in the low bits of its
    hash. A second sort, which has next to nothing left to do, settles the bits that made room.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes - hashes.min()
    keys <<= np.uint64(min(63, 64 - int(keys.max()).bit_length()))
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find_in_sorted(
    ascending: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values a sorted array holds, and the places of those that it does."""
    places = np.searchsorted(ascending, wanted)
    found = (
        ascending.take(places, mode="clip") == wanted
        if len(ascending)
        else np.zeros(len(wanted), bool)
    )
    return found, places[found]


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays into one value, so that a shuffle moves a run of records for the price of a row.

    Sorted numbers are stored as their steps. Unused high bytes are left out, and the others are regrouped
    by significance, which is what lets numbers compress. Byte strings of fixed length stay in one piece.
    """
    parts = []
    for column in columns:
        ascending = False
        width = column.itemsize
        base = 0
        stored = column
        if column.dtype.kind != "V" and len(column):
            values = np.ascontiguousarray(column).view(f"u{column.itemsize}")
            ascending = bool((values[1:] >= values[:-1]).all())
            base = values.min()
            stored = values - base
            if ascending:
                np.subtract(values[1:], values[:-1], out=stored[1:])
            width = (int(stored.max()).bit_length() + 7) // 8
            stored = stored.view(np.uint8).reshape(-1, column.itemsize).T[:width]
        body = _CODEC.compress(stored.tobytes(), asbytes=True)
        parts += [
            _HEADER.pack(
                column.dtype.char.encode(),
                ascending,
                width,
                int(base),
                len(column),
                len(body),
            ),
            body,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given."""
    columns, rest = [], memoryview(packed)
    while rest:
        code, ascending, width, base, length, size = _HEADER.unpack_from(rest)
        body = rest[_HEADER.size :][:size]
        rest = rest[_HEADER.size + size :]
        stored = np.frombuffer(
            _CODEC.decompress(body, width * length, asbytes=True), np.uint8
        )
        if code == b"V":
            columns.append(stored.view(f"V{width}"))
            continue
        dtype = np.dtype(code.decode())
        values = np.zeros(length, f"u{dtype.itemsize}")
        for significance, plane in enumerate(stored.reshape(width, length)):
            values.view(np.uint8)[significance :: dtype.itemsize] = plane
        if ascending:
            np.cumsum(values, out=values, dtype=values.dtype)
        values += values.dtype.type(base)
        columns.append(values.view(dtype))
    return columns
