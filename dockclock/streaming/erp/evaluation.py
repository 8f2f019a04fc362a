"""Incremental SLA evaluation of all orders from the header, line and event feeds."""

from abc import abstractmethod
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from dockclock.functions.times import epoch_micros, from_epoch_micros
from dockclock.operators import milestones, targets
from dockclock.operators.classification import ORDER_KEY, classify_active_orders
from dockclock.plans.sla.orders import EVALUATION, EVALUATION_COLUMNS
from dockclock.session import run_concurrently
from dockclock.sources.landed import EVENT_LOG, HEADERS, LINES
from dockclock.sources.store import Commit
from dockclock.streaming.erp.sinks import (
    TableSinks,
    landed_rows,
    get_affected_order_keys,
)
from dockclock.streaming.events.milestones import FIRST_EVENTS
from dockclock.streaming.incremental import ChangeSet, merge
from dockclock.streaming.job import with_heartbeat

_BREACH_CLOCK_KEY = "breaches counted at"


class EvaluationFeed(TableSinks):
    """Ingests the three feeds and evaluates both new and previously stored orders.

    The first micro-batch evaluates all orders; later ones evaluate only the affected orders. A
    batch runs at every trigger, even without new messages, and the clock is monotonic.
    """

    topics = ("oeordh", "oeordl", "otslog")

    @abstractmethod
    def update(
        self,
        changes: ChangeSet,
        previous_clock: datetime,
        clock: datetime,
        commit: Commit,
    ) -> None:
        """Update downstream tables for the re-evaluated orders and the time since ``previous_clock``."""

    def source(self) -> DataFrame:
        return with_heartbeat(super().source())

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        now_micros = epoch_micros(self.clock())
        previous_micros = commit.marks.get(_BREACH_CLOCK_KEY, now_micros)
        commit.marks[_BREACH_CLOCK_KEY] = max(previous_micros, now_micros)
        clocks = map(
            from_epoch_micros, (previous_micros, commit.marks[_BREACH_CLOCK_KEY])
        )
        self.update(self._land_and_evaluate(accepted, commit), *clocks, commit)

    def _land_and_evaluate(
        self, accepted: dict[str, DataFrame], commit: Commit
    ) -> ChangeSet:
        if EVALUATION not in commit:
            super().apply(accepted, commit)
            commit.replace(
                FIRST_EVENTS, milestones.aggregate_first_events(commit.read(EVENT_LOG))
            )
            input_dfs = map(commit.read, (HEADERS, LINES, FIRST_EVENTS))
            commit.replace(EVALUATION, self._evaluate(*input_dfs))
            evaluation_df = commit.read(EVALUATION)
            return ChangeSet(evaluation_df.limit(0), evaluation_df)

        if all(df.isEmpty() for df in accepted.values()):
            empty_df = self.spark.createDataFrame([], commit.schema(EVALUATION)).limit(
                0
            )
            return ChangeSet(empty_df, empty_df)

        first_events = commit.hold(
            milestones.aggregate_first_events(accepted["otslog"])
        )
        run_concurrently(
            self.spark,
            partial(super().apply, accepted, commit),
            partial(
                merge,
                commit,
                FIRST_EVENTS,
                first_events,
                milestones.combine_first_events,
            ),
        )
        affected_keys = get_affected_order_keys(accepted, commit)
        before_df, (headers, lines), first_events = run_concurrently(
            self.spark,
            partial(commit.lookup, EVALUATION, affected_keys),
            partial(landed_rows, affected_keys, ("oeordh", "oeordl"), commit),
            partial(commit.lookup, FIRST_EVENTS, affected_keys),
        )
        commit.upsert(
            EVALUATION,
            self._evaluate(headers, lines, first_events),
            removing=affected_keys,
        )
        return ChangeSet(before_df, commit.last_written(EVALUATION))

    def _evaluate(
        self, headers: DataFrame, lines: DataFrame, first_events: DataFrame
    ) -> DataFrame:
        orders = classify_active_orders(
            headers, lines, self.tables.lookup_table("ship_meth")
        )
        lifecycles = orders.join(
            milestones.derive_milestone_times(first_events), ORDER_KEY
        )
        evaluation_df = targets.evaluate(lifecycles, self.tables["sla_config"])
        return evaluation_df.selectExpr(*EVALUATION_COLUMNS)
