"""Tests for exact top-k search against brute-force scoring."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.llm import queries, queries_sql
from millwright.llm.cover_tree import CoverTree, DualTreeSearch
from millwright.llm.search import top_inner_products
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, run_duckdb

SCHEMA = "vec_id long, embedding array<double>"


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = np.random.default_rng(0).normal(size=(500, 3))
    tree = CoverTree(points, leaf_size=2)
    for node in np.arange(len(tree.size))[:, None]:
        assert (
            np.linalg.norm(points[tree.members(node)] - tree.centre[node], axis=1).max()
            == tree.radius[node]
        )
        if len(children := tree.children(node)):
            assert sorted(tree.members(children)) == sorted(tree.members(node))
            distances = np.linalg.norm(
                tree.centre[children, None] - tree.centre[children], axis=2
            )
            assert distances[distances > 0].min() > tree.radius[children].max()


@pytest.mark.parametrize(
    "dimensions, spread, leaf_size", [(2, 3, 1), (3, 1000, 16), (40, 50, 64)]
)
def test_dual_tree_search_is_exact_with_ties(dimensions, spread, leaf_size):
    points = (
        np.random.default_rng(dimensions)
        .integers(-spread, spread, (8000, dimensions))
        .astype(float)
    )
    ids = np.arange(len(points))
    search = DualTreeSearch(points[::20], ids[::20], points, ids, 5, leaf_size)
    scores = np.where(ids[::20, None] == ids, -inf, points[::20] @ points.T)
    assert search.found.tolist() == np.argsort(-scores, kind="stable")[:, :5].tolist()
    assert dimensions > 3 or search.scored < scores.size / 4


def test_blockwise_search_matches_brute_force(spark):
    points = np.random.default_rng(1).integers(-4, 5, (300, 4)).astype(float)
    points[100:200] = points[0]
    vectors_df = documents(spark, enumerate(points.tolist()), SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=4, block_rows=40, leaf_size=3
    )
    expected = []
    for query_id in range(0, 300, 3):
        top_k = sorted(
            (-points[query_id] @ points[vec_id], vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [nan, 1.0]),
        (5, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = documents(
        spark,
        [
            (1, [1.0, 2.0]),
            (6, [3.0]),
            (6, [3.0]),
            (7, []),
            (8, [-1.0, 0.0, 5.0]),
            *invalid_rows,
        ],
        SCHEMA,
    )
    result_df = top_inner_products(vectors_df.filter("vec_id < 6"), vectors_df)
    assert sorted(result_df.collect()) == [(1, 1, 6, 3), (1, 2, 7, 0), (1, 3, 8, -1)]


def test_either_table_may_be_empty(spark):
    single_df = documents(spark, [(1, [1.0])], SCHEMA)
    empty_df = documents(spark, [], SCHEMA)
    assert [
        top_inner_products(*inputs).count()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_duckdb(sample_dir, queries_sql.NEAREST_VECTORS),
    )


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    vectors = pa.array(
        [[1, 1], [-0.001, 0.5], [nan, 1], [inf, 1], [None, 1], None],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"vec_id": [-50, 1, 50, 100, 150, 200], "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    assert queries.nearest_vectors(spark, str(tmp_path)).collect() == [
        (-50, 1, 1, 256 * 127)
    ]
