"""Count the edges within a large cluster (``family``) of near-duplicates, avoiding most pairwise comparisons.

A cluster's centre is the set of shingles found in most of its members. If two members lack ``m1`` and ``m2``
of the centre's ``c`` shingles and have ``e1`` and ``e2`` extra ones, their Jaccard similarity is at least
``(c - m1 - m2) / (c + e1 + e2)``. That meets the threshold ``t`` whenever their distances from the centre,
``m + t * e`` each, sum to at most ``(1 - t) * c``. Members are therefore bucketed into rings by distance, and
two rings close enough to the centre are fully connected. All other pairs are compared exactly, using only the
few shingles in which each member differs from the centre. The choice of centre affects the cost, not the edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.llm.arrays import find_in_sorted
from millwright.llm.links import links_in_tiles
from millwright.llm.shingles import SHINGLES_PER_WEIGHT, ShingleSets
from millwright.llm.tasks import Columns, map_groups
from millwright.llm.texts import Texts
from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable

# Narrower rings avoid more comparisons, but each needs its own block, so a cluster gets one ring per two blocks.
_MAX_RINGS = 32

# A difference is far smaller than a text, so a ring block holds this many times as many members as a text block.
_DIFFERENCES_PER_TEXT = 2

_CARRIED = ("node", "family", "copies", "rings")
_PLACED = "node binary, family long, copies long, rings long, ring long, n_shingles long, difference binary"


def find_intra_cluster_edges(
    members: DataFrame, width: int, threshold: float, block_size: int
) -> DataFrame:
    """Count all edges between members of the same ``family``, in the output format of ``links_in_tiles``.

    Members have ``node``, ``copies``, ``text`` and the ``label`` of their block, which is one of the cluster's
    ``parts`` blocks. The centre is computed from the single block flagged ``is_sample``.
    """
    assigned_df = ScratchTable(_assign_rings(members, width, threshold)).rows
    weight = f"count(*) + sum(length(difference) / 8) / {SHINGLES_PER_WEIGHT}"
    n_blocks = (
        f"least(count(*), ceil(({weight}) / {_DIFFERENCES_PER_TEXT * block_size}))"
    )
    layouts_df = (
        assigned_df.groupBy("family", "ring")
        .agg(*aliased_columns(parts=n_blocks, copies="sum(copies)", node="min(node)"))
        .groupBy("family")
        .agg(
            *aliased_columns(
                layout="map_from_entries(collect_list((ring, (ring, parts, copies, node))))",
                first="min(ring)",
            )
        )
    )
    layouts_df = ScratchTable(layouts_df).rows
    joined_df = salted_join(assigned_df, layouts_df, ["family"])

    # Any member with a guaranteed edge also has one to the innermost ring, so all such members share a root.
    root = "array_min(filter(map_values(layout), other -> other.ring + first <= rings).node)"
    near_rings = "filter(map_values(layout), other -> other.ring + ring <= rings)"
    n_edges = f"aggregate({near_rings}, 0L, (total, other) -> total + other.copies) - IF(2 * ring <= rings, copies, 0)"
    guaranteed_edges_df = joined_df.selectExpr(
        "node", f"{root} AS root", f"{n_edges} AS links"
    ).filter("links > 0")

    far_rings = "filter(map_values(layout), other -> other.ring + ring > rings)"
    block_ids = "transform(sequence(0L, other.parts - 1), part -> xxhash64(family, other.ring, part))"
    tiles_df = joined_df.selectExpr(
        "node",
        "copies",
        "n_shingles",
        "difference",
        "xxhash64(family, ring, pmod(xxhash64(node), layout[ring].parts)) AS block",
        f"explode(flatten(transform({far_rings}, other -> {block_ids}))) AS other",
    )
    return guaranteed_edges_df.union(
        links_in_tiles(tiles_df, _compute_similarities, threshold)
    )


def _assign_rings(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each member's ``difference`` from the centre and its ``ring``, from 1 to the cluster's ``rings``."""
    samples_df = members.filter("is_sample").select("family", "text")
    centres = map_groups(
        [samples_df],
        "family",
        partial(_compute_centre, width),
        "family long, centre binary",
    )
    block_centres_df = salted_join(
        members.select("family", "label").distinct(), centres, ["family"]
    )
    n_rings = f"least({_MAX_RINGS}, 2 * (parts DIV 4 + 1)) AS rings"
    texts_df = members.selectExpr(
        "label AS block", "node", "family", "copies", n_rings, "text"
    )
    dfs = [texts_df, block_centres_df.selectExpr("label AS block", "centre")]
    return map_groups(
        dfs, "block", partial(_assign_block_rings, width, threshold), _PLACED
    )


def _compute_centre(width: int, family: int, sample: pa.Table) -> Iterator[Columns]:
    hashes, doc_counts = np.unique(
        _build_shingle_sets(sample, width).hashes, return_counts=True
    )
    yield {
        "family": [family],
        "centre": [hashes[2 * doc_counts > len(sample)].tobytes()],
    }


def _assign_block_rings(
    width: int, threshold: float, _: int, block: pa.Table, centres: pa.Table
) -> Iterator[Columns]:
    shingle_sets = _build_shingle_sets(block, width)
    centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
    differences, distances = [], []
    for shingles in np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1]):
        in_centre, indices = find_in_sorted(centre, shingles)
        missing = np.delete(centre, indices)
        extra = shingles[~in_centre]
        differences.append(missing.tobytes() + extra.tobytes())
        distances.append(len(missing) + threshold * len(extra))
    # Shrink the ring boundaries slightly, so that rounding can only send a pair to the exact comparison.
    n_rings = block["rings"][0].as_py()
    boundaries = (
        np.arange(1, n_rings) / n_rings * (1 - threshold) * len(centre) * (1 - 1e-9)
    )
    yield {
        **{name: block[name].combine_chunks() for name in _CARRIED},
        "ring": np.searchsorted(boundaries, distances, side="right") + 1,
        "n_shingles": shingle_sets.sizes,
        "difference": differences,
    }


def _compute_similarities(
    rows: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarities from each set's difference from the centre.

    Two sets differ in exactly those shingles where one of them, but not both, differs from the centre.
    """
    packed = Texts.of(rows["difference"])
    sizes = rows["n_shingles"].to_numpy()
    differences = ShingleSets(packed.data.copy().view(np.uint64), packed.offsets // 8)
    sym_diff_sizes = (
        differences.sizes[left, None]
        + differences.sizes[right]
        - 2 * differences.overlaps(left, right)
    )
    total_sizes = sizes[left, None] + sizes[right]
    return (total_sizes - sym_diff_sizes) / (total_sizes + sym_diff_sizes)


def _build_shingle_sets(block: pa.Table, width: int) -> ShingleSets:
    return ShingleSets.of(Texts.of(block["text"].combine_chunks()), width)
