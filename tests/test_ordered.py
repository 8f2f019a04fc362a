"""Tests for running totals, row numbers and top-N on skewed data, against a Python reference."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockclock.operators import keyed
from dockclock.operators.ordered import (
    with_row_number,
    with_running_total,
    get_top_n_per_group,
)
from tests.support import column, settings_changed

_random = Random(5)
ROWS = [
    {
        "id": n,
        "owner": _random.choice(["hot"] * 20 + [None, "", *"abcdefgh"]),
        "score": _random.choice([None, *range(9)]),
        "amount": _random.randrange(-5, 9),
    }
    for n in range(3000)
]


@pytest.fixture
def frame(spark):
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(pa.Table.from_pylist(ROWS))


@pytest.fixture
def best_first(spark):
    return [F.desc_nulls_last("score"), "id"]


def _compute_running_totals(
    value_fn, group=lambda row: repr(row["owner"])
) -> dict[int, int]:
    def sort_key(row: dict) -> tuple:
        return group(row), row["score"] is None, -(row["score"] or 0), row["id"]

    totals = {}
    for _, group_rows in groupby(sorted(ROWS, key=sort_key), group):
        group_rows = list(group_rows)
        totals |= zip(
            (row["id"] for row in group_rows), accumulate(map(value_fn, group_rows))
        )
    return totals


def test_running_totals_accumulate_across_partitions(frame, best_first):
    totals_df = with_running_total(frame, ["owner"], best_first, "amount", "total")
    assert column(totals_df, "total", by="id") == _compute_running_totals(
        lambda row: row["amount"]
    )


def test_row_numbers_are_global_without_group_keys(frame, best_first):
    numbered_df = with_row_number(frame, [], best_first)
    assert column(numbered_df, "row_no", by="id") == _compute_running_totals(
        lambda _: 1, group=lambda _: 0
    )


@pytest.mark.parametrize("broadcast_bytes", [0, keyed.BROADCAST_BYTES])
def test_row_numbering_preserves_partitioning_when_offsets_are_broadcast(
    spark, frame, best_first, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_rows = with_row_number(frame, ["owner"], best_first).collect()
    assert {row.id: row.row_no for row in numbered_rows} == _compute_running_totals(
        lambda _: 1
    )
    hot_key_row_numbers = [row.row_no for row in numbered_rows if row.owner == "hot"]
    assert (hot_key_row_numbers == sorted(hot_key_row_numbers)) == bool(broadcast_bytes)


def test_skewed_group_is_distributed_across_tasks(frame, best_first):
    numbered_df = with_row_number(frame, ["owner"], best_first).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(
        row.task for row in numbered_df.collect() if row.owner == "hot"
    )
    assert max(rows_per_task.values()) < 0.3 * rows_per_task.total()


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_handles_small_and_large_limits(frame, best_first, count):
    top_df = get_top_n_per_group(frame, ["owner"], best_first, count)
    ranks = _compute_running_totals(lambda _: 1)
    assert column(top_df, "row_no", by="id") == {
        row_id: rank for row_id, rank in ranks.items() if rank <= count
    }
