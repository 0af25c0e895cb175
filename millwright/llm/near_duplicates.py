"""Find near-duplicate documents by the Jaccard similarity of their word shingles and group them into classes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.chosen_path import SearchPlan, leaf_buckets
from millwright.llm.large_families import find_intra_cluster_edges
from millwright.llm.links import links_in_tiles
from millwright.llm.screening import plan_exact_checks
from millwright.llm.shingles import ShingleSets
from millwright.llm.tasks import (
    Columns,
    column,
    temp_column_name,
    row_key,
    with_computed_columns,
)
from millwright.llm.texts import Texts
from millwright.operators.graph import connected_components
from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.9999,
    max_depth: int = 5,
    small_bucket: int = 64,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``class_id``, ``n_links`` and ``is_first`` for each input row.

    Two rows share an edge if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. Words are split on ASCII whitespace and compared ignoring ASCII case. ``n_links`` is the row's
    degree. A class is a connected component, identified by its minimum ID, whose text is flagged ``is_first``.
    There are no false positives. An edge exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and exact duplicates always.

    Text shorter than ``width`` words forms a single shingle. Null or blank text forms a singleton class. Rows with
    a null ID are not compared and have a null class. Repeated rows are exact duplicates. Empty input returns no rows.

    Identical shingle sets are collapsed into one node. Chosen Path hashing buckets similar sets, and candidate pairs
    are filtered by sketch, then verified exactly, once each. Large buckets and clusters are split according to
    ``block_size``, which bounds task size without dropping candidates. In large near-duplicate clusters, edges
    guaranteed by a similarity lower bound are counted without pairwise comparison.
    """
    plan = SearchPlan.for_recall(threshold, recall, max_depth)
    texts = docs.select(
        *row_key(id_column, text_column), column(text_column).alias("text")
    )
    sketch_schema = "node binary, n_shingles long, samples array<int>, sketch binary"
    sketched = with_computed_columns(
        texts,
        partial(_compute_sketches, width),
        sketch_schema,
        F.when(F.col("id").isNotNull(), F.col("text")),
    )
    sketches = ScratchTable(sketched.drop("text"))
    nodes = ScratchTable(
        sketches.rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "samples", "sketch")
            ),
        )
    )

    buckets = leaf_buckets(nodes.rows, plan, small_bucket)
    blocks, tile_assignments = plan_exact_checks(
        nodes.rows, buckets, plan.min_agreement, block_size
    )
    candidates = blocks.join(nodes.rows.select("node", "first.*", "copies"), "node")
    members = ScratchTable(
        texts.join(candidates, ["id", "text_hash"])
        .drop("id", "text_hash")
        .dropDuplicates(["node"])
    )
    edges = ScratchTable(
        _find_exact_edges(members.rows, tile_assignments, width, threshold, block_size)
    )
    members.drop()

    classes = _assign_duplicate_classes(nodes.rows, edges.rows)
    result = ScratchTable(
        salted_join(
            sketches.rows.select("id", "text_hash", "node"), classes, ["node"], "left"
        ).selectExpr(
            "id AS doc_id",
            "text_hash",
            "coalesce(leader.id, id) AS class_id",
            "coalesce(links, 0) AS n_links",
            "leader IS NULL OR leader = struct(id, text_hash) AS is_first",
        )
    )
    for table in (sketches, nodes, edges):
        table.drop()
    return result.rows


def keep_class_representatives(
    docs: DataFrame,
    classes: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the documents ``jaccard_classes`` flagged ``is_first``, deduplicated and with their original columns."""
    join_keys = [temp_column_name(), temp_column_name()]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, row_key(id_column, text_column)))
    ).dropDuplicates(join_keys)
    duplicates = (
        classes.filter("NOT is_first").select("doc_id", "text_hash").toDF(*join_keys)
    )
    return keyed_docs.join(duplicates, join_keys, "left_anti").drop(*join_keys)


def _compute_sketches(width: int, values: pa.Array) -> Columns:
    """Compute each text's shingle set digest (``node``), shingle count, samples and sketch (one byte per sample)."""
    shingle_sets = ShingleSets.of(Texts.of(values), width)
    samples = shingle_sets.samples()
    return {
        "node": [
            digest.tobytes() if size else None
            for digest, size in zip(shingle_sets.digests(), shingle_sets.sizes)
        ],
        "n_shingles": shingle_sets.sizes,
        "samples": list(samples.view(np.int32)),
        "sketch": [row.tobytes() for row in samples.astype(np.uint8)],
    }


def _find_exact_edges(
    members: DataFrame,
    tile_assignments: DataFrame,
    width: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Find the edges within the assigned tiles and within clusters that span multiple blocks."""
    tile_members = members.select("node", "label", "copies", "text").join(
        tile_assignments, "label"
    )
    edges = links_in_tiles(
        tile_members, partial(_compute_similarities, width), threshold
    )
    large_clusters = members.filter("parts > 1")
    return (
        edges
        if large_clusters.isEmpty()
        else edges.union(
            find_intra_cluster_edges(large_clusters, width, threshold, block_size)
        )
    )


def _assign_duplicate_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its class representative (``leader``) and its per-document degree (``links``)."""
    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    labelled = ScratchTable(
        nodes.select("node", "first", "copies")
        .join(components, "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("n")), "node", "left")
        .selectExpr(
            "node",
            "first",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(n, 0) AS links",
        )
    ).rows
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return salted_join(labelled.drop("first"), representatives, ["component"])


def _compute_similarities(
    width: int, rows: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    return ShingleSets.of(Texts.of(rows["text"]), width).similarities(left, right)
