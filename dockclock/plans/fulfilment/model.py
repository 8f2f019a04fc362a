"""The incremental fulfilment model: an initial full build, then upserts driven by new headers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import NEXT_DAY_TIME, SNAPSHOT_TIME
from dockclock.functions.times import epoch_micros
from dockclock.operators import fulfilment
from dockclock.session import run_concurrently
from dockclock.sources.landed import HEADERS, LINES, PICKS
from dockclock.sources.partitions import by_order_block
from dockclock.sources.store import Snapshot, Store, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.erp.sinks import OrderRecordSinks

MODEL = Table("fulfilment_model", fulfilment.REPORT_KEY, by_order_block("order_number"))
_BUILT_AT_KEY = "fulfilment_model built at"


def _filter_new_headers(headers: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return headers received after the model's last update, or its build time if it is empty."""
    last_updated = (
        snapshot.read(MODEL).selectExpr("unix_micros(max(last_updated))").first()[0]
    )
    watermark = snapshot.marks[_BUILT_AT_KEY] if last_updated is None else last_updated
    return headers.filter(f"received_at > timestamp_micros({watermark})")


def run_model(
    store: Store,
    headers: DataFrame,
    lines: DataFrame,
    picks: DataFrame,
    routes: DataFrame,
    clock: datetime,
    branch: int | None = None,
) -> DataFrame:
    """Build the model, or upsert the orders whose header arrived after its last update.

    Only headers trigger updates and rows are never deleted: an order keeps its existing row if only
    its lines changed or it no longer qualifies. The table schema is synced to the model's columns.
    """
    with store.commit() as commit:
        if MODEL in commit:
            headers = _filter_new_headers(headers, commit)
        commit.marks.setdefault(_BUILT_AT_KEY, epoch_micros(clock))
        orders = fulfilment.get_warehouse_orders(
            headers, lines, picks, routes, fulfilment.ANY_WAREHOUSE, branch
        )
        updates_df = fulfilment.build_model_rows(orders, clock)
        commit.upsert(MODEL, updates_df)
        if commit.schema(MODEL).names != updates_df.columns:
            commit.replace(MODEL, commit.read(MODEL).select(*updates_df.columns))
    return commit.read(MODEL)


def fulfilment_incremental_merge(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    first_clock: datetime = SNAPSHOT_TIME,
    clock: datetime = NEXT_DAY_TIME,
    branch: int | None = None,
) -> DataFrame:
    """Ingest pending header, line and pick changes and merge their orders into the model.

    If there is no model yet, it is first built from the stored tables as of ``first_clock``.
    The merge looks up only the lines and picks of the new headers.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    routes = tables.lookup_table("ship_meth")
    sinks = OrderRecordSinks(tables, f"{store.folder.path}/landed")

    def build_if_absent() -> None:
        if MODEL not in store.snapshot():
            source_dfs = (tables[table.name] for table in (HEADERS, LINES, PICKS))
            run_model(store, *source_dfs, routes, first_clock, branch)

    run_concurrently(spark, build_if_absent, sinks.drain)
    landed = sinks.store.snapshot()
    headers = _filter_new_headers(landed.read(HEADERS), store.snapshot())
    order_keys = headers.select(*HEADERS.keys)
    lines, picks = run_concurrently(
        spark,
        partial(landed.lookup, LINES, order_keys.toDF("lbrnch", "lorder")),
        partial(landed.lookup, PICKS, order_keys.toDF("obr", "ono")),
    )
    return run_model(store, headers, lines, picks, routes, clock, branch)
