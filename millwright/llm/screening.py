"""Filter candidate pairs of bucketed sets by their sketches, and plan the tiles for exact comparison.

A pair can occur in many buckets, and near-duplicate groups have very many pairs, so pairs are never
materialized as rows. Instead, sets with the same minimum candidate neighbour form a cluster (``family``),
which is split into blocks of bounded weight. The plan lists which blocks to compare: each small cluster
with itself, and any two blocks connected by a candidate pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.llm.arrays import segment_ids
from millwright.llm.shingles import NUM_SAMPLES, SHINGLES_PER_WEIGHT
from millwright.llm.tasks import Columns
from millwright.llm.texts import Texts
from millwright.llm.tiles import Tiles, compare_tiles
from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable

Pairs = tuple[np.ndarray, np.ndarray]

# Sketches are much smaller than texts, so a bucket partition holds this many times as many members as a block.
_SKETCHES_PER_TEXT = 8


def plan_exact_checks(
    sets: DataFrame, buckets: DataFrame, min_agreement: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the block ``label`` of each ``node``, and each label's tile assignments.

    In an assignment, ``block`` is the label's side of the tile and ``other`` is the opposite side. Every
    pair that shares a bucket and at least ``min_agreement`` MinHash samples is compared in exactly one tile,
    unless both nodes belong to one cluster (``family``) with multiple ``parts``. One block per cluster is
    flagged ``is_sample``.
    """
    members = ScratchTable(buckets.join(sets.select("node", "sketch"), "node"))
    blocks = _assign_cluster_blocks(members.rows, sets, min_agreement, block_size)
    intra_cluster = (
        blocks.filter("relatives > 1 AND parts = 1").select("label").distinct()
    )

    tiles = _plan_cross_cluster_tiles(
        members.rows.join(blocks, "node"), _SKETCHES_PER_TEXT * block_size
    )
    block_pairs = compare_tiles(
        tiles,
        partial(_find_connected_blocks, min_agreement),
        "heavy long, light long, weight double",
    )
    cross_cluster = _batch_partner_blocks(
        ScratchTable(block_pairs.distinct()).rows, block_size
    )
    members.drop()
    assignments = ScratchTable(
        intra_cluster.selectExpr("label", "label AS block", "label AS other").union(
            cross_cluster
        )
    ).rows
    blocks = blocks.select("label", "node", "family", "parts", "is_sample")
    return (
        blocks.filter("parts = 1")
        .join(assignments, "label", "left_semi")
        .union(blocks.filter("parts > 1")),
        assignments,
    )


def _assign_cluster_blocks(
    members: DataFrame, sets: DataFrame, min_agreement: int, block_size: int
) -> DataFrame:
    """Assign a cluster and block to each node that may have a match.

    Clustering affects only performance, not the result. Members of a large bucket are therefore compared
    only with their own partition and the bucket's pivot, which keeps this step linear.
    """
    partition_size = _SKETCHES_PER_TEXT * block_size
    n_partitions = f"ceil(size / {partition_size})"
    partition_ids = f"IF(is_pivot, sequence(0L, {n_partitions} - 1), array(pmod(xxhash64(node, path), {n_partitions})))"
    tiles = members.selectExpr("*", f"explode({partition_ids}) AS part").selectExpr(
        "node",
        "sketch",
        "xxhash64(path, part) AS block",
        "xxhash64(path, part) AS other",
    )
    min_neighbours = compare_tiles(
        tiles,
        partial(_find_min_neighbours, min_agreement),
        "node binary, partner binary",
    )
    self_edges = members.filter(f"size > {partition_size}").select("node", "node")
    clusters = (
        min_neighbours.union(self_edges)
        .groupBy("node")
        .agg(*aliased_columns(family="xxhash64(min(partner))"))
    )
    nodes = ScratchTable(clusters.join(sets.select("node", "n_shingles"), "node")).rows

    total_weight = f"(count(*) + sum(n_shingles) / {SHINGLES_PER_WEIGHT})"
    n_blocks = f"least(count(*), ceil({total_weight} / {block_size}))"
    cluster_stats = nodes.groupBy("family").agg(
        *aliased_columns(
            relatives="count(*)",
            parts=n_blocks,
            weight=f"{total_weight} / {n_blocks}",
            drawn="min(xxhash64(node))",
        )
    )
    block_idx = "pmod(xxhash64(node), parts)"
    block_columns = aliased_columns(
        label=f"xxhash64(family, {block_idx})",
        is_sample=f"{block_idx} = pmod(drawn, parts)",
    )
    return ScratchTable(
        salted_join(nodes, cluster_stats, ["family"])
        .select("*", *block_columns)
        .drop("drawn")
    ).rows


def _plan_cross_cluster_tiles(members: DataFrame, partition_size: int) -> DataFrame:
    """Build tiles covering every cross-cluster pair within each bucket.

    Large buckets are partitioned. The partitions of a bucket's largest cluster come last and are not paired
    with each other, so the cost of a bucket of near-duplicates depends on the members outside that cluster.
    """
    cluster_counts = (
        members.filter(f"size > {partition_size}").groupBy("path", "family").count()
    )
    large_buckets = cluster_counts.groupBy("path").agg(
        *aliased_columns(
            core="max(struct(count, family)).family",
            core_parts=f"ceil(max(count) / {partition_size})",
            rest_parts=f"ceil((sum(count) - max(count)) / {partition_size})",
        )
    )
    partition_id = "IF(family = core, rest_parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), rest_parts))"
    other_partition_ids = (
        "sequence(0L, rest_parts - 1 + IF(family = core, 0, core_parts))"
    )
    return (
        salted_join(members, large_buckets, ["path"], "left")
        .fillna({"core_parts": 0, "rest_parts": 1})
        .filter("rest_parts > 0")
        .selectExpr(
            "*",
            f"xxhash64(path, {partition_id}) AS block",
            f"explode({other_partition_ids}) AS other_part",
        )
        .selectExpr(
            "sketch",
            "family",
            "label",
            "weight",
            "block",
            "xxhash64(path, other_part) AS other",
        )
    )


def _batch_partner_blocks(block_pairs: DataFrame, block_size: int) -> DataFrame:
    """Pair each block with batches of its lower-weight neighbours, to avoid shuffling it once per neighbour."""
    batch_counts = block_pairs.groupBy("heavy").agg(
        *aliased_columns(bundles=f"ceil(sum(ceil(weight)) / {block_size})")
    )
    return (
        salted_join(block_pairs, batch_counts, ["heavy"])
        .selectExpr("*", "xxhash64(heavy, pmod(light, bundles)) AS bundle")
        .selectExpr(
            "stack(2, heavy, heavy, bundle, light, bundle, heavy) AS (label, block, other)"
        )
        .distinct()
    )


def _filter_candidate_pairs(
    min_agreement: int, tiles: Tiles, pairs: Iterable[Pairs]
) -> Iterator[Pairs]:
    sketches = Texts.of(tiles.rows["sketch"]).data.reshape(-1, NUM_SAMPLES)
    for left, right in pairs:
        sample_matches = sketches.take(left, axis=0) == sketches.take(right, axis=0)
        is_candidate = (
            np.bitwise_count(sample_matches.view(np.uint64)).sum(axis=1, dtype=np.uint8)
            >= min_agreement
        )
        yield left[is_candidate], right[is_candidate]


def _find_min_neighbours(min_agreement: int, tiles: Tiles) -> Iterator[Columns]:
    """For each node with candidate neighbours, yield the minimum of those neighbours and the node itself.

    Every node is first compared with its tile's minimum node. Nodes that match it already have the smallest
    possible neighbour, so they need not be compared with each other.
    """
    nodes, ranks = tiles.ranked("node")
    tile_idx = segment_ids(tiles.offsets)
    rows = np.arange(len(ranks))
    min_rows = np.lexsort((ranks, tile_idx))[tiles.offsets[:-1]][tile_idx]
    is_unmatched = rows != min_rows
    matched_pairs = next(
        _filter_candidate_pairs(
            min_agreement, tiles, [(rows[is_unmatched], min_rows[is_unmatched])]
        )
    )
    is_unmatched[matched_pairs[0]] = False

    min_ranks = np.full(len(nodes), len(nodes))
    for left, right in chain(
        [matched_pairs],
        _filter_candidate_pairs(min_agreement, tiles, tiles.pairs_with(is_unmatched)),
    ):
        pair_min = np.minimum(ranks[left], ranks[right])
        np.minimum.at(min_ranks, ranks[left], pair_min)
        np.minimum.at(min_ranks, ranks[right], pair_min)
    has_neighbour = min_ranks < len(nodes)
    yield {
        "node": nodes.filter(has_neighbour),
        "partner": nodes.take(min_ranks[has_neighbour]),
    }


def _find_connected_blocks(min_agreement: int, tiles: Tiles) -> Iterator[Columns]:
    """Yield cross-cluster block pairs linked by a candidate pair, heavier block first, with the lighter's weight."""
    cluster_ids = tiles.rows["family"].to_numpy()
    blocks = np.rec.fromarrays(
        [tiles.rows["weight"], tiles.rows["label"]], names="weight, label"
    )
    blocks, ranks = np.unique(blocks, return_inverse=True)
    pairs = []
    for left, right in _filter_candidate_pairs(min_agreement, tiles, tiles.pairs()):
        pair_keys = np.maximum(ranks[left], ranks[right]) * len(blocks) + np.minimum(
            ranks[left], ranks[right]
        )
        pairs.append(np.unique(pair_keys[cluster_ids[left] != cluster_ids[right]]))
    heavy, light = np.divmod(np.unique(np.concatenate(pairs)), len(blocks))
    yield {
        "heavy": blocks["label"][heavy],
        "light": blocks["label"][light],
        "weight": blocks["weight"][light],
    }
