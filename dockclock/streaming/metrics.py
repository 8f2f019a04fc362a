"""Streaming ingestion of operational metrics."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.metrics import SAMPLE_COLUMNS, decode_samples
from dockclock.plans.monitoring.metrics import METRICS
from dockclock.sources.store import Commit
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import insert_absent
from dockclock.streaming.job import MessageJob


class MetricIngest(MessageJob):
    """Stores each metric sample once, checking only its own day's partition for duplicates."""

    topics = ("metrics",)

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        return decode_samples(messages)

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        insert_absent(commit, METRICS, accepted["metrics"].selectExpr(*SAMPLE_COLUMNS))

    def result(self) -> DataFrame:
        return self.store.read(METRICS)


def metric_ingest(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Ingest pending metric messages and return the metrics table."""
    return MetricIngest(Tables(spark, data_dir), out_dir).drain().result()
