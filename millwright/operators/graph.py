"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.skew import salted_join
from millwright.sources.workspace import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` in the undirected edges (``a``, ``b``). Self-loops are allowed.

    Each iteration merges every node into its minimum neighbour, itself included. The first iteration
    compares node ids, which resolves most small components immediately. Later iterations compare hashes,
    which shrinks any graph by a constant factor, so even a long chain converges in a logarithmic number
    of iterations. Partial aggregation and salted joins keep the edges of a high-degree node from
    landing in a single task. Each component is labelled with one of its nodes.
    """
    # Use scratch tables: a checkpoint retains its plan's size estimate, whose digit count would triple each iteration.
    merge_mappings = []
    edge_table = ScratchTable(edges.select("a", "b"))
    for seed in count():
        edges = edge_table.rows
        previous_edge_table = edge_table
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        rank = F.xxhash64(F.lit(seed), "neighbour") if seed else F.col("neighbour")
        merge_mappings.append(
            ScratchTable(
                neighbours.groupBy("node").agg(
                    F.min_by("neighbour", rank).alias("leader")
                )
            ).rows
        )
        for endpoint in ("a", "b"):
            edges = _apply_merges(edges, endpoint, merge_mappings[-1])
        edge_table = ScratchTable(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        previous_edge_table.drop()
        if edge_table.rows.isEmpty():
            break

    labels = merge_mappings.pop()
    for merge_mapping in reversed(merge_mappings):
        labels = _apply_merges(merge_mapping, "leader", labels)
    return labels.toDF("node", "component")


def _apply_merges(df: DataFrame, column: str, merge_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = salted_join(df, merge_mapping.toDF(column, "merged"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("merged", column)).drop("merged")
