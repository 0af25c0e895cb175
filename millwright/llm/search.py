"""Exact top-k maximum inner product search over blocks of queries and blocks of vectors."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.cover_tree import DualTreeSearch
from millwright.llm.tasks import Columns, column, map_groups
from millwright.sources.workspace import ScratchTable


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    block_rows: int = 8192,
    leaf_size: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1 and ties are broken by the smaller id. A query never matches its own id. Scores are
    doubles, so they are exact up to 2**53 for integer vectors. Shorter vectors are zero-padded.

    Rows with a null id or vector, or a null or non-finite component, are ignored. Identical rows are
    deduplicated, and queries with the same id share one ranking. The result is empty if either input is.

    Both inputs are hash-partitioned into blocks of about ``block_rows`` rows, so identical vectors don't cause
    skew and nothing is broadcast. Each task builds cover trees for one block of each and runs a dual-tree search.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_query_blocks = _assign_blocks(
        queries, block_rows, id_column, vector_column
    )
    vectors, n_vector_blocks = _assign_blocks(
        vectors, block_rows, id_column, vector_column
    )
    query_tiles_expr = f"sequence(block * {n_vector_blocks}, block * {n_vector_blocks} + {n_vector_blocks - 1})"
    vector_tiles_expr = (
        f"sequence(block, {n_query_blocks * n_vector_blocks - 1}L, {n_vector_blocks}L)"
    )

    def search_tile(
        _: int, query_block: pa.Table, vector_block: pa.Table
    ) -> Iterator[Columns]:
        if not len(query_block) or not len(vector_block):
            return
        vector_block = vector_block.sort_by("id")
        query_ids = query_block["id"].to_numpy()
        vector_ids = vector_block["id"].to_numpy()
        matrix = _pad_vectors(
            pa.concat_arrays(
                [*query_block["vector"].chunks, *vector_block["vector"].chunks]
            )
        )
        result = DualTreeSearch(
            matrix[: len(query_block)],
            query_ids,
            matrix[len(query_block) :],
            vector_ids,
            k,
            leaf_size,
        )
        has_match = result.scores > -np.inf
        yield {
            "query_id": query_ids[np.nonzero(has_match)[0]],
            "vec_id": vector_ids[result.found[has_match]],
            "score": result.scores[has_match],
        }

    tiled_inputs = [
        queries.selectExpr("id", "vector", f"explode({query_tiles_expr}) AS tile"),
        vectors.selectExpr("id", "vector", f"explode({vector_tiles_expr}) AS tile"),
    ]
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        map_groups(
            tiled_inputs,
            "tile",
            search_tile,
            "query_id long, vec_id long, score double",
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _assign_blocks(
    df: DataFrame, block_rows: int, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows as ``id``, ``vector`` and ``block``, along with the number of blocks."""
    valid_df = ScratchTable(
        df.select(
            column(id_column).cast("long"), column(vector_column).cast("array<double>")
        )
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")
        .distinct()
    ).rows
    n_blocks = max(1, ceil(valid_df.count() / block_rows))
    return (
        valid_df.withColumn(
            "block", F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks))
        ),
        n_blocks,
    )


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
