"""SLA metrics and alerts computed from the event stream against a static snapshot of orders."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import SNAPSHOT_TIME
from dockclock.functions.times import timestamp_literal
from dockclock.operators import breaches, milestones, records, targets
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate, anti_join, union_all
from dockclock.plans.sla.breaches import SLA_CONFIG
from dockclock.plans.sla.orders import load_classified_orders
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_order_block
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.events.milestones import FIRST_EVENTS, read_timed_event_stream
from dockclock.streaming.incremental import ChangeSet, adjust_totals, revise
from dockclock.streaming.job import StreamJob, with_heartbeat

ORDER_TYPES = Table("order_types", tuple(ORDER_KEY), by_order_block("order_id"))
PICK_STATUS = Table("pick_status_5min", ("bucket", "order_type", "pick_sla_status"))
ALERTS = Table(
    "breach_alerts", (*ORDER_KEY, "stage", "sla_status"), by_order_block("order_id")
)
# Pending alerts that fire unless an event cancels them first. Only in-progress orders have timers.
TIMERS = Table("alert_timers")


def update_alerts(commit: Commit, orders: ChangeSet, clock: datetime) -> None:
    """Replace the alerts and timers of the re-evaluated orders and fire all timers that are due."""
    stale_df, timers_df = map(breaches.due_times, orders)
    if TIMERS in commit:
        stale_df = commit.hold(stale_df.selectExpr(*ALERTS.keys))
        timers_df = union_all(
            timers_df, anti_join(commit.read(TIMERS), stale_df, ALERTS.keys)
        )
    timers_df = commit.hold(timers_df)
    is_due = f"due_ts <= {timestamp_literal(clock)}"
    # The first write populates the cache. Concurrent writes would each recompute the timers.
    commit.upsert(ALERTS, timers_df.filter(is_due), removing=stale_df)
    commit.replace(TIMERS, timers_df.filter(f"NOT {is_due}"))


class _EvaluatingJob(StreamJob):
    """Base class for jobs that evaluate the SLA status of orders affected by new events.

    Order types and SLA targets are snapshotted on the first run, so an order's previous
    contribution can be recomputed from its previous milestones.
    """

    def source(self) -> DataFrame:
        return read_timed_event_stream(self.tables)

    def prepare(self, commit: Commit) -> None:
        order_types_df = load_classified_orders(self.tables).selectExpr(
            *ORDER_KEY, "order_type", "has_backorder"
        )
        run_concurrently(
            self.spark,
            partial(commit.replace, ORDER_TYPES, order_types_df),
            partial(commit.replace, SLA_CONFIG, self.tables["sla_config"]),
        )

    def evaluate(self, batch: DataFrame, commit: Commit) -> ChangeSet:
        """Merge a micro-batch's milestones and evaluate its orders before and after the merge."""
        first_events_df = commit.hold(milestones.aggregate_first_events(batch))
        changes, orders_df = run_concurrently(
            self.spark,
            partial(
                revise,
                commit,
                FIRST_EVENTS,
                first_events_df,
                milestones.combine_first_events,
            ),
            partial(commit.lookup, ORDER_TYPES, first_events_df.select(*ORDER_KEY)),
        )
        config_df = commit.read(SLA_CONFIG)
        lifecycles = (
            orders_df.join(milestones.derive_milestone_times(df), ORDER_KEY)
            for df in changes
        )
        return ChangeSet(*(targets.evaluate(df, config_df) for df in lifecycles))


class PickStatusCounts(_EvaluatingJob):
    """Incrementally counts orders by five-minute bucket, order type and pick SLA status."""

    def process(self, batch: DataFrame, commit: Commit) -> None:
        group_by = [breaches.CREATION_BUCKET, "order_type", "pick_sla_status"]
        old_counts_df, new_counts_df = (
            aggregate(
                records.build_order_records(evaluated_df),
                group_by,
                "count(*) AS order_count",
            )
            for evaluated_df in self.evaluate(batch, commit)
        )
        adjust_totals(commit, PICK_STATUS, old_counts_df, new_counts_df)

    def result(self) -> DataFrame:
        return self.store.read(PICK_STATUS)


class BreachAlerts(_EvaluatingJob):
    """Raises one alert when a stage becomes slow and another when it becomes delayed.

    Events set and cancel timers. Every trigger, even one without events, converts expired timers
    into alerts. A late-arriving event corrects or retracts the alerts for its order.
    """

    def source(self) -> DataFrame:
        return with_heartbeat(super().source())

    def process(self, batch: DataFrame, commit: Commit) -> None:
        update_alerts(commit, self.evaluate(batch, commit), self.clock())

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


def pick_status_5min_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Update the five-minute pick status counts from new events and return the counts."""
    return PickStatusCounts(Tables(spark, data_dir), out_dir).drain().result()


def breach_alerts_stream(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Process new events, fire the timers due as of ``clock``, and return all alerts."""
    return (
        BreachAlerts(Tables(spark, data_dir), out_dir, lambda: clock).drain().result()
    )
