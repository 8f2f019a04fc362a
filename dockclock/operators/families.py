"""Resolve split orders into families (parent-child trees) using pointer jumping.

Each split order stores a pointer to an ancestor and its distance from it. Each iteration replaces
that pointer with the ancestor's own, so a chain of n links resolves in about log2(n) iterations.
Orders that have reached a root leave the active set. Each iteration is materialized to shared
storage. All joins on an ancestor are salted, because one large family can heavily skew the key.
"""

import itertools

from pyspark.sql import DataFrame

from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.skew import join_salted
from dockclock.session import new_work_dir, materialize_to_parquet


def _build_parent_pointers(picks: DataFrame, orders: DataFrame) -> DataFrame:
    """Point each split order at its lowest-numbered parent that exists in the same branch."""
    parent_edges = picks.filter("parentord != ono").selectExpr(
        "obr", "ono", "parentord AS ancestor"
    )
    valid_edges = join_salted(
        parent_edges, orders.withColumnRenamed("ono", "ancestor"), ["obr", "ancestor"]
    )
    return aggregate(
        valid_edges, ["obr", "ono"], "min(ancestor) AS ancestor"
    ).selectExpr("*", "1L AS depth", "false AS at_root")


def _jump_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each unresolved pointer with its ancestor's. An ancestor without one is a root."""
    ancestor_pointers = pointers.selectExpr(
        "obr", "ono AS ancestor", "struct(ancestor, depth, at_root) AS next"
    )
    return join_salted(
        unresolved, ancestor_pointers, ["obr", "ancestor"], "left"
    ).selectExpr(
        "obr",
        "ono",
        "coalesce(next.ancestor, ancestor) AS ancestor",
        "depth + coalesce(next.depth, 0) AS depth",
        "coalesce(next.at_root, true) AS at_root",
    )


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Iterate until every pointer is ``at_root``, except those in or descended from a cycle."""
    work_dir = new_work_dir(pointers.sparkSession)
    unresolved = materialize_to_parquet(pointers, f"{work_dir}/pass-0")
    resolved_dfs = []
    for iteration in itertools.count(1):
        updated = materialize_to_parquet(
            _jump_pointers(unresolved, union_all(unresolved, *resolved_dfs)),
            f"{work_dir}/pass-{iteration}",
        )
        resolved_dfs.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        # Depths are contiguous, so if an iteration resolves no orders, no later one will.
        if not updated.selectExpr("bool_or(at_root) AND NOT bool_and(at_root)").first()[
            0
        ]:
            return union_all(unresolved, *resolved_dfs)


def build_order_families(picks: DataFrame) -> DataFrame:
    """Return each picked order with its ``root_order``, ``depth`` and ``family_size``.

    All three are null for an order whose parent chain leads into a cycle.
    """
    orders = picks.select("obr", "ono").distinct()
    split_orders = _resolve_roots(_build_parent_pointers(picks, orders))
    descendants = split_orders.filter("at_root").selectExpr(
        "obr", "ono", "ancestor AS root_order", "depth"
    )
    family_sizes = aggregate(
        descendants, ["obr", "root_order"], "count(*) + 1 AS family_size"
    )
    roots = (
        orders.join(split_orders, ["obr", "ono"], "left_anti")
        .selectExpr("*", "ono AS root_order", "0L AS depth")
        .join(family_sizes, ["obr", "root_order"], "left")
        .fillna(1, ["family_size"])
    )
    cyclic_orders = split_orders.filter("NOT at_root").select("obr", "ono")
    return union_all(
        cyclic_orders,
        roots,
        join_salted(descendants, family_sizes, ["obr", "root_order"], "left"),
    )
