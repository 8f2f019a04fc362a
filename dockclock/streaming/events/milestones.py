"""Order milestone times, updated incrementally without rescanning the event log."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.milestones import (
    combine_first_events,
    aggregate_first_events,
    derive_milestone_times,
)
from dockclock.sources.partitions import by_order_block
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import merge
from dockclock.streaming.job import StreamJob

FIRST_EVENTS = Table("order_milestones", tuple(ORDER_KEY), by_order_block("order_id"))


def read_timed_event_stream(tables: Tables) -> DataFrame:
    """Read the event log as a stream, selecting only the columns needed to derive milestones."""
    return tables.stream("raw_otslog").select(
        "olbran", "olord", "oltran", "oltdat", "olttim"
    )


class MilestoneTracker(StreamJob):
    """Tracks each order's earliest time per milestone, regardless of event arrival order."""

    def source(self) -> DataFrame:
        return read_timed_event_stream(self.tables)

    def process(self, batch: DataFrame, commit: Commit) -> None:
        merge(
            commit,
            FIRST_EVENTS,
            commit.hold(aggregate_first_events(batch)),
            combine_first_events,
        )

    def result(self) -> DataFrame:
        return derive_milestone_times(self.store.read(FIRST_EVENTS))


def order_milestones_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Merge new events into the milestone table and return each order's milestone times."""
    return MilestoneTracker(Tables(spark, data_dir), out_dir).drain().result()
