"""Helpers for merging a micro-batch into a keyed table while reading only the affected rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from dockclock.operators.keyed import aggregate, anti_join, union_all
from dockclock.sources.store import Commit, Table

# Reduces existing and incoming rows to one row per key.
CombineFn = Callable[[DataFrame], DataFrame]


class ChangeSet(NamedTuple):
    """The rows for a set of keys before and after an update."""

    before: DataFrame
    after: DataFrame


def lookup_stored_rows(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Return the stored rows matching the keys in ``rows``, or none if the table does not exist."""
    return (
        commit.lookup(table, rows.selectExpr(*table.keys))
        if table in commit
        else rows.limit(0)
    )


def insert_absent(commit: Commit, table: Table, rows: DataFrame) -> None:
    """Deduplicate ``rows`` by key and append those whose key is not already in the table."""
    rows = rows.dropDuplicates(list(table.keys))
    if table in commit:
        rows = commit.hold(rows)
        rows = anti_join(rows, lookup_stored_rows(commit, table, rows), table.keys)
    commit.append(table, rows)


def merge(commit: Commit, table: Table, rows: DataFrame, combine: CombineFn) -> None:
    """Apply ``combine`` to ``rows`` and the stored rows with the same keys; upsert the result."""
    commit.upsert(
        table, combine(union_all(lookup_stored_rows(commit, table, rows), rows))
    )


def revise(
    commit: Commit, table: Table, rows: DataFrame, combine: CombineFn
) -> ChangeSet:
    """Like :func:`merge`, but return the old and new rows so callers can update derived data."""
    before_df = (
        commit.hold(lookup_stored_rows(commit, table, rows))
        if table in commit
        else rows.limit(0)
    )
    commit.upsert(table, combine(union_all(before_df, rows)))
    return ChangeSet(before_df, commit.last_written(table))


def adjust_totals(
    commit: Commit, table: Table, withdrawn: DataFrame, added: DataFrame
) -> None:
    """Subtract ``withdrawn`` from running totals, add ``added``, and delete all-zero groups."""
    measure_types = {
        name: sql_type for name, sql_type in added.dtypes if name not in table.keys
    }
    negated_df = withdrawn.selectExpr(
        *table.keys, *(f"-{name} AS {name}" for name in measure_types)
    )
    changes_df = union_all(added, negated_df)
    if table in commit:
        changes_df = commit.hold(changes_df)
        changes_df = union_all(
            lookup_stored_rows(commit, table, changes_df), changes_df
        )
    totals_df = aggregate(
        changes_df,
        table.keys,
        *(
            f"CAST(sum({name}) AS {sql_type}) AS {name}"
            for name, sql_type in measure_types.items()
        ),
    )
    is_all_zero = " AND ".join(f"{name} = 0" for name in measure_types)
    commit.upsert(
        table,
        totals_df.filter(f"NOT ({is_all_zero})"),
        removing=totals_df.filter(is_all_zero),
    )
