"""A read-only map from hashes to numeric rows, stored as sorted arrays in files that workers memory-map.

Each shard is one file. A hash is split into a shard id, a slot in the shard's directory, and a remainder,
and only the sorted remainders are stored. Rows are dictionary-encoded, so each remainder has an index into the
shard's distinct rows. This takes under ten bytes per entry, and all workers on a machine share the mapped pages.
"""

from dataclasses import dataclass, field
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from millwright.llm.arrays import lengths_to_offsets, runs
from millwright.sources.filesystem import qualify_path
from millwright.sources.workspace import shuffle_files_released

_SLOT_BITS, _REMAINDER_BITS = 19, 32
_ENTRIES_PER_SHARD = 4 << _SLOT_BITS

# Shard header: remainder width in bits, maximum slot size, then the length and item size of each of the four arrays.
_HEADER_FIELDS = 10


@dataclass(frozen=True)
class KeySpace:
    """Truncates hashes to the number of bits needed for the table's size.

    The collision probability per entry is 1e-9. Beyond 17 billion entries, all 64 bits are in use and
    the probability grows linearly with the entry count.
    """

    shards: int

    @classmethod
    def for_entries(cls, n_entries: int) -> "KeySpace":
        return cls(max(1, ceil(n_entries / _ENTRIES_PER_SHARD)))

    @property
    def bits(self) -> int:
        """The number of key bits below the shard id."""
        return min(_SLOT_BITS + _REMAINDER_BITS, 64 - self.shards.bit_length())

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.shards << self.bits)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(self.bits)).astype(np.min_scalar_type(self.shards))

    def within_shard(self, keys: np.ndarray) -> np.ndarray:
        return keys & np.uint64((1 << self.bits) - 1)

    def shard_file(self, keys: np.ndarray, rows: np.ndarray) -> bytes:
        """Serialize one shard from its sorted, distinct keys and one row of doubles per key."""
        # A sparse shard is smaller with a short directory and wide remainders.
        slot_bits = (
            _SLOT_BITS if len(keys) >> _SLOT_BITS else (len(keys) // 2).bit_length()
        )
        remainder_bits = self.bits - slot_bits
        slots, remainders = _split_keys(self.within_shard(keys), remainder_bits)
        slot_sizes = np.bincount(slots, minlength=1 << slot_bits)
        row_bytes = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
        )
        codes = row_bytes.dictionary_encode().indices.to_numpy()
        distinct_rows = np.zeros((codes.max() + 1, rows.shape[1]))
        distinct_rows[codes] = rows
        codes = codes.astype(np.min_scalar_type(len(distinct_rows)))
        arrays = [
            distinct_rows.ravel(),
            remainders,
            lengths_to_offsets(slot_sizes).astype(np.uint32),
            codes,
        ]
        header = [
            remainder_bits,
            slot_sizes.max(),
            *(size for array in arrays for size in (len(array), array.itemsize)),
        ]
        return b"".join(
            array.tobytes() for array in [np.array(header, np.int64), *arrays]
        )


@dataclass(frozen=True)
class HashArrays:
    """A handle to a stored map. Shards are memory-mapped lazily, on first lookup."""

    space: KeySpace
    width: int
    location: str
    present: frozenset[int]
    _mapped: dict = field(default_factory=dict, compare=False, repr=False)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is missing."""
        keys = self.space.keys(hashes)
        shard_ids = self.space.shard_of(keys)
        order = np.argsort(shard_ids, kind="stable")
        keys = self.space.within_shard(keys[order])
        rows = np.zeros((len(keys), self.width))
        for shard_id, segment in runs(shard_ids[order]):
            if shard_id in self.present:
                rows[segment] = self._shard(shard_id).lookup(keys[segment])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)

    def _shard(self, shard_id: int) -> "_Shard":
        if shard_id not in self._mapped:
            scheme, _, path = self.location.partition(":")
            folder = path if scheme == "file" else SparkFiles.get(Path(path).name)
            files = list(Path(folder, f"shard={shard_id}").glob("part-*"))
            if len(files) != 1:
                raise FileNotFoundError(
                    f"This worker can't see shard {shard_id} of {self.location}"
                )
            self._mapped[shard_id] = _Shard(files[0], self.width)
        return self._mapped[shard_id]


def store_shards(shards: DataFrame, folder: str) -> str:
    """Write the ``file`` column to a new folder, partitioned by ``shard``, and return the fully qualified path.

    Spark's text writer outputs the bytes unchanged, and commits them safely even if tasks are lost.
    """
    with shuffle_files_released(shards.sparkSession):
        shards.selectExpr("shard", "string(file)").write.partitionBy("shard").text(
            folder, compression="none"
        )
    return distribute_to_executors(shards.sparkSession, folder)


def distribute_to_executors(spark: SparkSession, folder: str) -> str:
    """Make a folder available to executors and return its fully qualified path.

    A mounted folder is memory-mapped in place; any other is copied to each executor's local disk.
    """
    location = qualify_path(spark, folder)
    if not location.startswith("file:"):
        spark.sparkContext.addFile(location, recursive=True)
    return location


class _Shard:
    def __init__(self, path: Path, width: int) -> None:
        with pa.memory_map(str(path)) as file:
            buffer = file.read_buffer()
        self._remainder_bits, self._fullest, *sizes = np.frombuffer(
            buffer, np.int64, _HEADER_FIELDS
        ).tolist()
        arrays, offset = [], 8 * _HEADER_FIELDS
        for length, item_size in zip(sizes[::2], sizes[1::2]):
            arrays.append(np.frombuffer(buffer, f"u{item_size}", length, offset))
            offset += length * item_size
        rows, self._remainders, self._directory, self._codes = arrays
        self._rows = rows.view(np.float64).reshape(-1, width)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Look up all keys with a vectorized binary search within each key's slot."""
        slots, targets = _split_keys(keys, self._remainder_bits)
        low = self._directory.take(slots).astype(np.int64)
        high = self._directory.take(slots + 1).astype(np.int64) - 1
        is_occupied = low <= high
        for power in reversed(range((self._fullest - 1).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            low = np.where(self._remainders.take(probe) <= targets, probe, low)
        rows = self._rows.take(self._codes.take(low, mode="clip"), axis=0)
        rows[~is_occupied | (self._remainders.take(low, mode="clip") != targets)] = 0
        return rows


def _split_keys(keys: np.ndarray, remainder_bits: int) -> tuple[np.ndarray, np.ndarray]:
    remainders = (keys & np.uint64((1 << remainder_bits) - 1)).astype(
        np.uint32 if remainder_bits <= 32 else np.uint64
    )
    return (keys >> np.uint64(remainder_bits)).view(np.int64), remainders
