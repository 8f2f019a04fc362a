"""Tests for the output store: atomic commits, upserts and partition pruning."""

from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from dockclock.functions.filters import TimeRange
from dockclock.plans.commerce.reports import ORDERS_BY_DAY, commerce_day_store
from dockclock.sources import store as store_module
from dockclock.sources.partitions import ORDERS_PER_BLOCK, Partitioning, by_order_block
from dockclock.sources.store import Store, Table
from tests import builders as b
from tests.support import collect_sorted_rows

UNPARTITIONED_TABLE = Table("plain", ("id",))
PARTITIONED_TABLE = Table("blocked", ("id",), by_order_block("id"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def rows(spark):
    def build_df(values_by_id: dict):
        values_sql = ", ".join(
            f"({'NULL' if key is None else key}, {v})"
            for key, v in values_by_id.items()
        )
        return spark.sql(
            f"SELECT bigint(id), value FROM VALUES {values_sql} AS (id, value)"
        )

    return build_df


def test_commit_is_atomic_across_tables(store, rows):
    original_df = store.replace(UNPARTITIONED_TABLE, rows({1: 1}))
    with store.commit() as commit:
        commit.replace(UNPARTITIONED_TABLE, rows({2: 2}))
        commit.replace(PARTITIONED_TABLE, rows({3: 3}))
        assert (
            collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, 1)]
            and PARTITIONED_TABLE not in store.snapshot()
        )
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) + collect_sorted_rows(
        store.read(PARTITIONED_TABLE)
    ) == [(2, 2), (3, 3)]
    assert collect_sorted_rows(original_df) == [(1, 1)]


def test_failed_commit_has_no_effect_and_its_files_are_later_listed_as_unused(
    store, rows
):
    store.replace(UNPARTITIONED_TABLE, rows({1: 1}))
    with pytest.raises(RuntimeError), store.commit() as failed_commit:
        failed_commit.upsert(UNPARTITIONED_TABLE, rows({1: 2}))
        raise RuntimeError
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, 1)]
    assert store.snapshot().unused_paths() == []

    with store.commit() as next_commit:
        next_commit.append(UNPARTITIONED_TABLE, rows({3: 3}))
    first_commit_path, failed_write_path = store.snapshot().unused_paths()
    assert first_commit_path.endswith("01.json")
    assert all(
        failed_write_path in path
        for path in failed_commit.last_written(UNPARTITIONED_TABLE).inputFiles()
    )


def test_concurrent_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.replace(UNPARTITIONED_TABLE, rows({1: 1}))
        store.replace(UNPARTITIONED_TABLE, rows({2: 2}))
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(2, 2)]


def test_compaction_preserves_rows_and_skips_large_files(
    spark, store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES_PER_PARTITION", 4)
    table = Table("signed", ("id",), Partitioning("negative", "id < 0"))
    large_df = store.replace(table, spark.range(20_000).selectExpr("id", "-1 AS value"))
    rng, expected = Random(3), collect_sorted_rows(large_df)
    keys = [None, *range(-3, 5)]
    for step in range(9):
        new_rows, deleted_rows = (
            dict.fromkeys(rng.sample(keys, 3), step) for _ in range(2)
        )
        with store.commit() as commit:
            if step % 3:
                commit.upsert(table, rows(new_rows), removing=rows(deleted_rows))
                expected = [
                    row for row in expected if row[0] not in new_rows | deleted_rows
                ]
            else:
                commit.append(table, rows(new_rows))
        expected += new_rows.items()
        assert Counter(collect_sorted_rows(store.read(table))) == Counter(expected)
    files = store.read(table).inputFiles()
    assert set(large_df.inputFiles()) < set(files)
    assert max(Counter(Path(path).parent.name for path in files).values()) <= 4


def test_schema_evolution_adds_columns_but_rejects_type_changes(store, rows):
    store.replace(UNPARTITIONED_TABLE, rows({1: 1}))
    with store.commit() as commit:
        commit.append(
            UNPARTITIONED_TABLE, rows({2: 2}).selectExpr("id", "'new' AS note")
        )
    assert collect_sorted_rows(store.read(UNPARTITIONED_TABLE)) == [
        (1, 1, None),
        (2, None, "new"),
    ]
    with pytest.raises(
        TypeError, match="plain.note is string"
    ), store.commit() as commit:
        commit.append(
            UNPARTITIONED_TABLE, rows({3: 3}).selectExpr("id", "value AS note")
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_prunes_partitions_by_key(store, rows, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(store_module, "BROADCAST_BYTES", broadcast_bytes)
    store.replace(PARTITIONED_TABLE, rows({1: 1, 2: 2, 2 * ORDERS_PER_BLOCK: 3}))
    matched_df = store.snapshot().lookup(
        PARTITIONED_TABLE, rows({1: 0, 7: 0}).select("id")
    )
    assert collect_sorted_rows(matched_df) == [(1, 1)]
    assert all("order_block=0" in path for path in matched_df.inputFiles())


def test_read_period_prunes_partitions_by_day(spark, data_folder, store):
    orders = [b.make_shop_order(f"o{n}", "c1", "1.00", b.ago(days=n)) for n in range(4)]
    commerce_day_store(spark, data_folder(shop_orders=orders), store.folder.path)
    period = TimeRange(b.ago(days=2), b.ago(days=1))
    period_df = store.snapshot().read_period(ORDERS_BY_DAY, "order_date", period)
    assert collect_sorted_rows(period_df.select("order_id")) == [("o1",), ("o2",)]
    scanned_partitions = {Path(path).parent.name for path in period_df.inputFiles()}
    assert scanned_partitions == {"utc_day=2025-12-21", "utc_day=2025-12-22"}


def test_reading_unknown_table_raises(store):
    with pytest.raises(LookupError, match="no table plain"):
        store.read(UNPARTITIONED_TABLE)


def test_append_rejects_mismatched_partitioning(store, rows):
    store.replace(PARTITIONED_TABLE, rows({1: 1}))
    with pytest.raises(
        ValueError, match="blocked is partitioned by"
    ), store.commit() as commit:
        commit.append(Table(PARTITIONED_TABLE.name), rows({2: 2}))
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [(1, 1)]
    assert collect_sorted_rows(
        store.replace(Table(PARTITIONED_TABLE.name), rows({2: 2}))
    ) == [(2, 2)]


def test_new_commits_are_discovered_without_directory_listing(spark, store, tmp_path):
    def write_empty_commit(writer: Store) -> None:
        with writer.commit():
            pass

    write_empty_commit(store)
    assert store.snapshot().number == 1
    for _ in range(3):
        write_empty_commit(Store(spark, tmp_path))
    filesystem = store.folder._files
    store.folder._files = SimpleNamespace(
        exists=filesystem.exists, open=filesystem.open
    )
    assert store.snapshot().number == 4
