"""Streaming deduplication of the order event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.milestones import with_event_time
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_day
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import insert_absent
from dockclock.streaming.job import StreamJob

CLEAN_LOG = Table(
    "clean_event_log", ("olbran", "olord", "oltran", "event_ts"), by_day("event_ts")
)
REJECTED_EVENTS = Table("rejected_events")


class EventDeduplication(StreamJob):
    """Appends the first occurrence of each event and quarantines rows with a null key column.

    Duplicates share the original's event time, so only that day's partition is searched.
    """

    def source(self) -> DataFrame:
        events_df = with_event_time(self.tables.stream("raw_otslog"))
        null_checks = " ".join(
            f"WHEN {name} IS NULL THEN 'no {name}'" for name in CLEAN_LOG.keys
        )
        validated_df = events_df.selectExpr("*", f"CASE {null_checks} END AS reason")
        return validated_df.selectExpr(
            *CLEAN_LOG.keys, "nvl2(reason, struct(*), NULL) AS rejected"
        )

    def process(self, batch: DataFrame, commit: Commit) -> None:
        batch = commit.hold(batch)
        valid_df = batch.filter("rejected IS NULL").drop("rejected")
        rejected_df = batch.filter("rejected IS NOT NULL").select("rejected.*")
        run_concurrently(
            self.spark,
            partial(insert_absent, commit, CLEAN_LOG, valid_df),
            partial(commit.append, REJECTED_EVENTS, rejected_df),
        )

    def result(self) -> DataFrame:
        return self.store.read(CLEAN_LOG)


def event_dedup_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate new events and return the clean event log."""
    return EventDeduplication(Tables(spark, data_dir), out_dir).drain().result()
