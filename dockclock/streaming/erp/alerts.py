"""End-to-end pipeline from the ERP change feeds to alerts on slow and delayed stages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import NEXT_DAY_TIME
from dockclock.sources.store import Commit
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.erp.evaluation import EvaluationFeed
from dockclock.streaming.events.service_levels import ALERTS, update_alerts
from dockclock.streaming.incremental import ChangeSet


class AlertFeed(EvaluationFeed):
    """Updates the alerts as orders arrive or change and as time passes.

    A header may arrive before or after its events. An order's alerts are removed when it is
    cancelled or backordered, and restored if that is reverted.
    """

    def update(
        self,
        changes: ChangeSet,
        previous_clock: datetime,
        clock: datetime,
        commit: Commit,
    ) -> None:
        update_alerts(commit, changes, clock)

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


def sla_feed_to_alerts(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = NEXT_DAY_TIME,
) -> DataFrame:
    """Ingest the pending ERP changes and return all alerts as of ``clock``."""
    return AlertFeed(Tables(spark, data_dir), out_dir, lambda: clock).drain().result()
