"""Exact all-pairs comparison within a tile, aggregated inside the task to one row per set."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.tasks import Columns
from millwright.llm.tiles import Tiles, compare_tiles

# Takes a tile's rows and its left and right slices, and returns the left-by-right similarity matrix.
SimilarityFunction = Callable[[pa.RecordBatch, slice, slice], np.ndarray]


def links_in_tiles(
    members: DataFrame, similarities: SimilarityFunction, threshold: float
) -> DataFrame:
    """Return the edge count (``links``) and a connected ``root`` for each ``node`` that has edges.

    Edges are weighted by the neighbour's ``copies``. A node has one row per batch of tiles in which it has edges.
    """
    return compare_tiles(
        members,
        partial(_find_edges, similarities, threshold),
        "node binary, root binary, links long",
    )


def _find_edges(
    similarities: SimilarityFunction, threshold: float, tiles: Tiles
) -> Iterator[Columns]:
    nodes, ranks = tiles.ranked("node")
    copies = tiles.rows["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    parents = np.arange(len(nodes))
    for start, end, left_end, right_start in zip(
        tiles.offsets, tiles.offsets[1:], *tiles.sides()
    ):
        scores = similarities(
            tiles.rows[start:end],
            slice(left_end - start),
            slice(right_start - start, None),
        )
        left, right = np.nonzero(np.triu(scores >= threshold, start - right_start + 1))
        left, right = left + start, right + right_start
        np.add.at(degrees, ranks[left], copies[right])
        np.add.at(degrees, ranks[right], copies[left])
        _union_pairs(parents, ranks[left], ranks[right])
    connected = np.flatnonzero(degrees)
    yield {
        "node": nodes.take(connected),
        "root": nodes.take(_find_roots(parents, connected)),
        "links": degrees[connected],
    }


def _union_pairs(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's components in place, in a union-find forest where each root is its tree's smallest member."""
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parents, b, a)


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    while ((ancestors := parents[members]) != members).any():
        members = ancestors
    return members
