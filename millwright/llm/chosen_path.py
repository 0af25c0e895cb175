"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash signature. Each bucket draws ``1 / threshold`` signature positions
on average and splits on the token at each. A pair at the similarity threshold therefore shares one child
bucket in expectation, while less similar pairs are quickly separated.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns
from millwright.llm.shingles import NUM_SAMPLES
from millwright.operators.skew import get_shuffle_partitions
from millwright.sources.workspace import ScratchTable


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters, including the independent ``runs`` and the MinHash matches required for exact verification."""

    threshold: float
    max_depth: int
    runs: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_depth: int
    ) -> "SearchPlan":
        """Plan the fewest runs that achieve ``recall`` for pairs exactly at the threshold, even at ``max_depth``."""
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        match_counts = range(NUM_SAMPLES + 1)
        match_pmf = np.array(
            [
                comb(NUM_SAMPLES, n)
                * threshold**n
                * (1 - threshold) ** (NUM_SAMPLES - n)
                for n in match_counts
            ]
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 4))
        if not min_agreement:
            raise ValueError(
                f"{NUM_SAMPLES} samples are too few for this recall at so low a threshold"
            )
        draws, p_extra_draw = divmod(1 / threshold, 1)
        p_survival = np.ones(NUM_SAMPLES + 1)
        for _ in range(max_depth):
            p_child_miss = 1 - p_survival * np.array(match_counts) / NUM_SAMPLES
            p_survival = 1 - p_child_miss**draws * (
                1 - p_extra_draw + p_extra_draw * p_child_miss
            )
        sufficient_runs = (
            runs
            for runs in count(1)
            if (match_pmf * (1 - (1 - p_survival) ** runs))[min_agreement:].sum()
            >= recall
        )
        return cls(threshold, max_depth, next(sufficient_runs), min_agreement)


def leaf_buckets(sets: DataFrame, plan: SearchPlan, leaf_size: int) -> DataFrame:
    """Return buckets for brute-force comparison: ``node``, ``path``, bucket ``size`` and ``is_pivot`` (lowest node).

    Splitting stops once a bucket has at most ``leaf_size`` sets or more than half of its parent's. In the latter
    case the sets are similar, so splitting would only duplicate them. Singleton buckets are dropped. All runs
    are processed together, level by level, and buckets with identical members are deduplicated.
    """
    draws = f"sequence(1, int({1 / plan.threshold}D + pmod(xxhash64(parent.path), 1000000) / 1000000))"
    token = f"samples[int(pmod(xxhash64(parent.path, draw), {NUM_SAMPLES}))]"
    child = f"struct(xxhash64(parent.path, draw, {token}) AS path, parent.size AS parent_size)"
    children = f"inline(flatten(transform(parents, parent -> transform({draws}, draw -> {child}))))"
    salt = f"pmod(hash(node), {8 * get_shuffle_partitions(sets.sparkSession)}) AS salt"

    signatures = sets.select("node", "samples")
    roots = f"transform(sequence(1L, {plan.runs}L), run -> struct(run AS path, bigint(NULL) AS size)) AS parents"
    frontier = signatures.selectExpr("*", roots)
    levels = []
    for depth in range(1, plan.max_depth + 1):
        assignments = ScratchTable(frontier.selectExpr("node", salt, children))
        members = _join_bucket_members(
            _aggregate_buckets(assignments.rows, size="count(*)").filter("size > 1"),
            assignments.rows,
        )
        is_leaf = f"({depth == plan.max_depth} OR size <= {leaf_size} OR 2 * size > parent_size) IS TRUE AS is_leaf"
        levels.append(
            ScratchTable(
                members.selectExpr("node", "salt", "path", "size", is_leaf)
            ).rows
        )
        assignments.drop()
        if levels[-1].filter("NOT is_leaf").isEmpty():
            break
        non_leaves_by_node = levels[-1].filter("NOT is_leaf").groupBy("node")
        frontier = non_leaves_by_node.agg(
            *aliased_columns(parents="collect_list(struct(path, size))")
        ).join(signatures, "node")

    leaves = reduce(DataFrame.union, levels).filter("is_leaf")
    buckets_by_hash = _aggregate_buckets(
        leaves, content="bit_xor(xxhash64(node))", pivot="min(node)"
    ).groupBy("content")
    distinct_buckets = buckets_by_hash.agg(
        *aliased_columns(bucket="min(struct(path, pivot, salts))")
    ).select("bucket.*")
    return _join_bucket_members(distinct_buckets, leaves).selectExpr(
        "node", "path", "size", "node = pivot AS is_pivot"
    )


def _aggregate_buckets(members: DataFrame, **aggregates: str) -> DataFrame:
    return members.groupBy("path").agg(
        *aliased_columns(aggregates, salts="collect_set(salt)")
    )


def _join_bucket_members(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Join buckets to their members on a salted key, replicating each bucket row across its salts to avoid skew."""
    return members.join(
        buckets.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt"),
        ["path", "salt"],
    )
