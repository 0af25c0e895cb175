"""Pairwise comparison of two bounded blocks within a task, without materialising the pairs as rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.llm.arrays import segment_ids, concat_ranges, run_offsets, runs
from millwright.llm.tasks import Columns, map_batches

_PAIRS_PER_BATCH = 1 << 14


class Tiles(NamedTuple):
    """A batch of complete tiles. Tile ``i`` is rows ``offsets[i]:offsets[i + 1]``: one or two consecutive blocks."""

    rows: pa.RecordBatch
    offsets: np.ndarray

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return where each tile's left side ends and right side starts. A self-paired block is both sides."""
        block, left, right = (
            self.rows[name].to_numpy() for name in ("block", "left", "right")
        )
        starts = self.offsets[:-1]
        left_ends = starts + np.add.reduceat(block == left, starts)
        return left_ends, np.where((left == right)[starts], starts, left_ends)

    def ranked(self, name: str) -> tuple[pa.Array, np.ndarray]:
        """Return a column's sorted distinct values and each row's index into them."""
        distinct = self.rows[name].unique().sort()
        return distinct, pc.index_in(self.rows[name], distinct).to_numpy().astype(
            np.int64
        )

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices pairing each left row with every later right row in its tile."""
        tile_ids = segment_ids(self.offsets)
        row_ids = np.arange(len(self.rows))
        left_end, right_start, end = (
            bounds[tile_ids] for bounds in (*self.sides(), self.offsets[1:])
        )
        candidate_starts = np.where(
            row_ids < left_end, np.maximum(row_ids + 1, right_start), end
        )
        return _pairs(candidate_starts, end - candidate_starts)

    def pairs_with(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs with at least one row selected by ``mask``. Requires single-block tiles."""
        tile_ids = segment_ids(self.offsets)
        next_rows = np.arange(1, len(self.rows) + 1)
        order = np.lexsort((~mask, tile_ids))
        for left, right in _pairs(
            next_rows, (self.offsets[1:][tile_ids] - next_rows) * mask[order]
        ):
            yield order[left], order[right]


def compare_tiles(
    members: DataFrame, compare: Callable[[Tiles], Iterable[Columns]], schema: str
) -> DataFrame:
    """Partition rows into tiles by the unordered pair (``block``, ``other``) and pass complete tiles to ``compare``."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = run_offsets(rows["left"].to_numpy(), rows["right"].to_numpy())[
                :-1
            ]
            pending = [rows[offsets[-1] :]]
            if offsets[-1]:
                yield from compare(Tiles(rows[: offsets[-1]], offsets))
        for rows in pending:
            yield from compare(Tiles(rows, np.array([0, len(rows)])))

    tiled = members.selectExpr(
        "*", "least(block, other) AS left", "greatest(block, other) AS right"
    ).drop("other")
    partitioned = tiled.repartition("left", "right").sortWithinPartitions(
        "left", "right", "block"
    )
    return map_batches(partitioned, compare_partition, schema)


def _pairs(
    candidate_starts: np.ndarray, pair_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    row_ids = np.arange(len(pair_counts))
    for _, part in runs(np.cumsum(pair_counts) // _PAIRS_PER_BATCH):
        yield np.repeat(row_ids[part], pair_counts[part]), concat_ranges(
            candidate_starts[part], pair_counts[part]
        )
