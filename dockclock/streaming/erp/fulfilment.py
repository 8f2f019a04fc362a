"""Streaming jobs that recompute the fulfilment tables when ERP records change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.operators import fulfilment
from dockclock.operators.keyed import broadcast_if_small, union_all
from dockclock.plans.fulfilment.reports import FULFILMENT_METRICS, fulfilment_metrics
from dockclock.sources.landed import (
    EVENT_LOG,
    FEED_CARRIERS,
    FEED_ROUTES,
    HEADERS,
    LINES,
    PICKS,
    TOPIC_TABLES,
)
from dockclock.sources.partitions import by_order_block
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.erp.sinks import (
    OrderRecordSinks,
    TableSinks,
    landed_rows,
    get_affected_order_keys,
)
from dockclock.streaming.incremental import merge
from dockclock.streaming.job import Clock, StreamJob, wall_clock

FULFILMENT = Table(
    "order_fulfilment", fulfilment.REPORT_KEY, by_order_block("order_number")
)
REPORT = Table(
    "fulfilment_report", fulfilment.REPORT_KEY, by_order_block("order_number")
)
PROGRESS = Table("event_progress", fulfilment.PROGRESS_KEY, by_order_block("order_id"))

_REPORT_BRANCH_KEY = "fulfilment_report branch"


class FulfilmentRecompute(OrderRecordSinks):
    """Ingests header, line and pick changes and recomputes the affected orders.

    The row of an order that no longer qualifies is deleted.
    """

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        super().apply(accepted, commit)
        affected_keys = get_affected_order_keys(accepted, commit)
        headers, lines, picks = landed_rows(affected_keys, self.topics, commit)
        orders = fulfilment.get_warehouse_orders(
            headers,
            lines,
            picks,
            self.tables.lookup_table("ship_meth"),
            fulfilment.ANY_COMPANY,
        )
        fulfilment_df = fulfilment.build_current_rows(orders)
        commit.upsert(
            FULFILMENT, fulfilment_df, removing=affected_keys.toDF(*FULFILMENT.keys)
        )

    def result(self) -> DataFrame:
        return self.store.read(FULFILMENT)


class ReportFeed(TableSinks):
    """Ingests all six feeds and maintains the fulfilment report, for one branch or for all.

    After the first micro-batch, an order is recomputed only if it appears in the batch or its route
    or carrier has changed. Events are aggregated incrementally, so the event log is not rescanned.
    """

    topics = tuple(TOPIC_TABLES)

    def __init__(
        self,
        tables: Tables,
        out_dir: str | None = None,
        clock: Clock = wall_clock,
        branch: int | None = None,
    ):
        super().__init__(tables, out_dir, clock)
        self.branch = branch
        snapshot = self.store.snapshot()
        if REPORT in snapshot and snapshot.marks.get(_REPORT_BRANCH_KEY) != branch:
            raise ValueError(
                f"the report in {self.store.folder.path} covers other branches"
            )

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        super().apply(accepted, commit)
        if self.branch is not None:
            commit.marks[_REPORT_BRANCH_KEY] = self.branch
        report_args = (
            commit.read(FEED_ROUTES),
            commit.read(FEED_CARRIERS),
            self.branch,
        )
        if REPORT not in commit:
            commit.replace(PROGRESS, fulfilment.event_progress(commit.read(EVENT_LOG)))
            input_dfs = map(commit.read, (HEADERS, LINES, PICKS, PROGRESS))
            commit.replace(
                REPORT, fulfilment.build_feed_report_rows(*input_dfs, *report_args)
            )
            return

        batch_progress = commit.hold(fulfilment.event_progress(accepted["otslog"]))
        merge(commit, PROGRESS, batch_progress, fulfilment.combine_progress)
        headers = union_all(accepted["oeordh"], self._rerouted(commit))
        affected_keys = get_affected_order_keys(accepted | {"oeordh": headers}, commit)
        input_dfs = landed_rows(affected_keys, OrderRecordSinks.topics, commit)
        report_df = fulfilment.build_feed_report_rows(
            *input_dfs, commit.lookup(PROGRESS, affected_keys), *report_args
        )
        commit.upsert(REPORT, report_df, removing=affected_keys.toDF(*REPORT.keys))

    def _rerouted(self, commit: Commit) -> DataFrame:
        """Return the headers that match the old or new code of a changed route or carrier."""
        previous_snapshot = self.store.snapshot()

        def get_changed_keys(table: Table, *key_exprs: str) -> DataFrame:
            before_df = previous_snapshot.read(table)
            after_df = commit.read(table)
            row_counts = (
                union_all(before_df, after_df).groupBy(*before_df.columns).count()
            )
            return broadcast_if_small(
                row_counts.filter("count = 1").selectExpr(*key_exprs)
            )

        headers = commit.read(HEADERS).selectExpr("brnch", "order_no", "dlvrcd")
        changed_routes = get_changed_keys(
            FEED_ROUTES, "branch AS brnch", "ship_meth AS dlvrcd"
        )
        changed_carriers = get_changed_keys(FEED_CARRIERS, "trim(ship_meth) AS code")
        return union_all(
            headers.join(changed_routes, ["brnch", "dlvrcd"], "left_semi"),
            headers.join(changed_carriers, F.expr("trim(dlvrcd) = code"), "left_semi"),
        )

    def result(self) -> DataFrame:
        return self.store.read(REPORT)


class MetricsRefreshOnChange(StreamJob):
    """Refreshes the fulfilment metrics whenever a new file arrives in a raw table.

    New files only act as a trigger; each refresh reads the tables in full.
    """

    def source(self) -> DataFrame:
        raw_tables = (HEADERS, LINES, PICKS, EVENT_LOG)
        return union_all(
            *(
                self.tables.stream(table.name).select("received_at")
                for table in raw_tables
            )
        )

    def process(self, batch: DataFrame, commit: Commit) -> None:
        commit.replace(FULFILMENT_METRICS, fulfilment_metrics(self.tables))

    def result(self) -> DataFrame:
        return self.store.read(FULFILMENT_METRICS)


def fulfilment_recompute_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending record changes and return the fulfilment rows of all affected orders."""
    return FulfilmentRecompute(Tables(spark, data_dir), out_dir).drain().result()


def fulfilment_feed_to_report(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Ingest all pending ERP changes and return the fulfilment report, using the feeds' carriers."""
    return ReportFeed(Tables(spark, data_dir), out_dir, branch=branch).drain().result()
