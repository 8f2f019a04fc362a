"""End-to-end pipeline from the ERP change feeds to the dashboards' five-minute breach tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import NEXT_DAY_TIME
from dockclock.operators import breaches
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate, union_all
from dockclock.plans.sla.breaches import read_breach_tables, write_breach_tables
from dockclock.session import run_concurrently
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.erp.evaluation import EvaluationFeed
from dockclock.streaming.incremental import ChangeSet, adjust_totals

# Open orders, whose status can still escalate as time passes, and the counts of all other orders.
OPEN_ORDERS = Table("running_orders")
SETTLED_COUNTS = Table("settled_counts", tuple(breaches.COUNT_KEY))


def _select_order_counts(counts_df: DataFrame, count_expr: str) -> DataFrame:
    """Select ``count_expr`` as ``order_count`` for the groups where it is positive."""
    return counts_df.filter(f"{count_expr} > 0").selectExpr(
        *breaches.COUNT_KEY, f"{count_expr} AS order_count"
    )


class BreachTableFeed(EvaluationFeed):
    """Ingests headers, lines and events and refreshes the four breach tables in the same commit.

    For each order affected by a batch, the old contribution to the counts is retracted and the new
    one is added. The passage of time affects only orders with an open stage that is not yet
    delayed, so only those are recounted at every trigger.
    """

    def update(
        self,
        changes: ChangeSet,
        previous_clock: datetime,
        clock: datetime,
        commit: Commit,
    ) -> None:
        before_df, to_count_df = changes
        has_prior_state = OPEN_ORDERS in commit
        if has_prior_state:
            open_df = commit.read(OPEN_ORDERS)
            to_count_df = union_all(
                to_count_df, open_df.join(before_df, ORDER_KEY, "left_anti")
            )
        was_open, is_open = (
            breaches.can_escalate(as_of) for as_of in (previous_clock, clock)
        )
        retracted_df = breaches.count_breaches_per_bucket(
            before_df.filter(f"NOT {was_open}"), clock
        )
        open_count_expr = f"count_if({is_open}) AS running_count"
        counts_df = commit.hold(
            breaches.count_breaches_per_bucket(to_count_df, clock, open_count_expr)
        )
        added_df = _select_order_counts(counts_df, "order_count - running_count")
        run_concurrently(
            self.spark,
            partial(commit.replace, OPEN_ORDERS, to_count_df.filter(is_open)),
            partial(adjust_totals, commit, SETTLED_COUNTS, retracted_df, added_df),
        )
        # The first batch counts every order. Later batches must add the previously settled ones.
        if has_prior_state:
            partials_df = union_all(
                commit.read(SETTLED_COUNTS),
                _select_order_counts(counts_df, "running_count"),
            )
            counts_df = aggregate(
                partials_df, SETTLED_COUNTS.keys, "sum(order_count) AS order_count"
            )
        write_breach_tables(commit, counts_df.drop("running_count"))

    def result(self) -> DataFrame:
        return read_breach_tables(self.store.snapshot())


def sla_feed_to_dashboard(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = NEXT_DAY_TIME,
) -> DataFrame:
    """Ingest the pending ERP changes and return the four breach tables as of ``clock``."""
    return (
        BreachTableFeed(Tables(spark, data_dir), out_dir, lambda: clock)
        .drain()
        .result()
    )
