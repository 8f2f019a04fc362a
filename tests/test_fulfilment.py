"""Tests for the fulfilment reports, the incremental model and split-order hierarchies."""

from collections import Counter
from random import Random

from dockclock.plans.fulfilment import reports
from dockclock.plans.fulfilment.model import (
    MODEL,
    fulfilment_incremental_merge,
    run_model,
)
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables
from tests import builders as b
from tests.support import assert_results_equal, column, collect_sorted_rows


def _build_warehouse_tables(*orders: int, **header_columns) -> dict[str, list[dict]]:
    return {
        "raw_oeordh": [b.header(order, **header_columns) for order in orders],
        "raw_oeordl": [b.line(order) for order in orders],
        "raw_wmopckh": [b.pick(order) for order in orders],
    }


def test_report_uses_latest_event_matching_order_and_order_date(spark, data_folder):
    events = [
        b.make_event(1, "RLS", b.ago(hours=3)),
        b.make_event(1, "RLS", b.ago(hours=2)),
        b.make_event(1, "PCK", b.ago(hours=1), olttim="unreadable"),
        b.make_event(1, "SHV", b.ago(days=40), olodat=20251113),
    ]
    folder = data_folder(**_build_warehouse_tables(1, 2), raw_otslog=events)
    report_df = reports.fulfilment_report(spark, folder, branch=b.BRANCH)
    assert collect_sorted_rows(
        report_df.select("order_number", "status", "pick_strt_dt", "pick_cmp_dt")
    ) == [
        (1, "PickC", "2025-12-22 22:00:00", None),
        (2, " ", None, None),
    ]
    assert reports.fulfilment_report(spark, folder, branch=b.BRANCH + 1).isEmpty()


def test_incremental_merge_tracks_only_header_changes_and_is_idempotent(
    spark, data_folder
):
    backorder = {"LBRNCH": b.BRANCH, "LLINE": 1, "RSTAT": 1, "IEXCH": " ", "BOQTY": 5}
    changes = [
        b.make_change_message("oeordl", LORDER=order, **backorder) for order in (1, 2)
    ]
    changes.append(
        b.make_change_message("oeordh", BRNCH=b.BRANCH, ORDER=2, OTYPE=3, RSTAT=1)
    )
    folder = data_folder(
        **_build_warehouse_tables(1, 2),
        setup_files=b.make_field_specs(),
        bus_messages=changes,
    )
    model_df = fulfilment_incremental_merge(spark, folder, f"{folder}/out")
    assert column(model_df, "status", by="order_number") == {1: "Processing", 2: "BO"}
    assert_results_equal(
        fulfilment_incremental_merge(spark, folder, f"{folder}/out"), model_df
    )


def test_model_schema_evolution_adds_and_drops_columns(spark, data_folder):
    tables = Tables(spark, data_folder(**_build_warehouse_tables(1)))
    store = Store(spark)
    input_dfs = [
        tables[name]
        for name in ("raw_oeordh", "raw_oeordl", "raw_wmopckh", "ship_meth")
    ]
    model_df = run_model(store, *input_dfs, b.CLOCK)
    store.replace(MODEL, model_df.selectExpr("* EXCEPT (ship_sla)", "1 AS retired"))
    assert run_model(store, *input_dfs, b.ago(days=-1)).columns == model_df.columns


def _resolve_order_hierarchy(picks: list[dict]) -> list[tuple]:
    """Compute each order's expected root, depth and family size by traversing parent links."""
    orders = {(pick["obr"], pick["ono"]) for pick in picks}
    parents = {}
    for pick in picks:
        order, parent = (pick["obr"], pick["ono"]), (pick["obr"], pick["parentord"])
        if parent != order and parent in orders:
            parents[order] = min(parent, parents.get(order, parent))
    paths = {order: [order] for order in orders}
    for path in paths.values():
        while path[-1] in parents and len(path) <= len(orders):
            path.append(parents[path[-1]])
    family_sizes = Counter(path[-1] for path in paths.values())
    return [
        (
            (*order, None, None, None)
            if path[-1] in parents
            else (*order, path[-1][1], len(path) - 1, family_sizes[path[-1]])
        )
        for order, path in paths.items()
    ]


def test_pick_order_roots_handles_deep_chains_cycles_and_skew(spark, data_folder):
    rng = Random(4)
    chain = [b.pick(n, parentord=n - 1) for n in range(1, 131)]
    cycle_with_tail = [
        b.pick(200 + n, parentord=200 + (n - 1 if n else 4)) for n in range(12)
    ]
    star = [b.pick(n, parentord=64) for n in range(300, 450)]
    random_graph = [
        b.pick(n, obr=200, picker=picker, parentord=rng.choice([None, *range(150)]))
        for n in range(60)
        for picker in ("P1", "P2")
    ]
    picks = chain + cycle_with_tail + star + random_graph
    actual_df = reports.pick_order_roots(spark, data_folder(raw_wmopckh=picks))
    assert Counter(collect_sorted_rows(actual_df)) == Counter(
        _resolve_order_hierarchy(picks)
    )
