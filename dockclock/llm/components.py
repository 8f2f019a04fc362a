"""Connected components by iterative graph contraction, with a bounded number of edges per task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.frames import stored
from dockclock.operators.skew import join_salted


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left`` and ``right`` index pair in place (vectorized union-find).

    ``roots`` maps each index to the smallest member of its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_roots(links: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node reachable through this subset of edges."""
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([links["a_rank"], links["b_rank"]])[first_indices]
    rank_order = np.argsort(ranks)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(np.argsort(rank_order)[endpoints], 2))
    root_indices = rank_order[roots]
    return pa.table(
        {
            "node": nodes[rank_order],
            "root": nodes[root_indices],
            "rank": ranks[root_indices],
        }
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stored(ordered.distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = join_salted(df, mapping.toDF(column, "_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each ``node`` of the edges (a, b) with its ``component``, the id of one member node.

    In each iteration, every task runs union-find on its subset of the edges, and each node is mapped
    to the lowest-ranked root that any task found for it. Ranks are rehashed per iteration, so even a
    long chain shrinks by a constant factor in expectation. Nodes are 64-bit integers; self-loops and
    edges with a null endpoint are ignored.
    """
    mappings = []
    links = _normalize_edges(links)
    while num_tasks := math.ceil(links.count() / links_per_task):
        ranked = links.selectExpr(
            "*",
            f"xxhash64({len(mappings)}, a) AS a_rank",
            f"xxhash64({len(mappings)}, b) AS b_rank",
            f"pmod(xxhash64(a, b), {num_tasks}) AS task",
        )
        local_roots = ranked.groupBy("task").applyInArrow(
            _find_local_roots, "node long, root long, rank long"
        )
        mapping = stored(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        )
        mappings.append(mapping)
        if num_tasks == 1:
            break
        links = _normalize_edges(
            _relabel_nodes(stored(_relabel_nodes(links, "a", mapping)), "b", mapping)
        )
    components = mappings.pop() if mappings else links.toDF("node", "component")
    for mapping in reversed(mappings):
        components = stored(_relabel_nodes(mapping, "component", components))
    return components
