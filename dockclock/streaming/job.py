"""Base classes for streaming jobs: checkpointing, exactly-once commits and dead-letter handling.

All writes from a micro-batch are committed atomically, together with the batch ID. If Spark
replays the batch after a failure, it is either skipped or reprocessed in full, so even running
totals stay correct.

Rows can arrive arbitrarily late, which rules out watermarks. To avoid unbounded executor state,
jobs persist their state in tables and look up only the keys affected by each batch.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockclock.functions.text import quoted_name
from dockclock.operators.keyed import aggregate, union_all
from dockclock.session import run_concurrently
from dockclock.sources.partitions import BY_TOPIC
from dockclock.sources.store import Commit, Store, Table
from dockclock.sources.tables import KAFKA_METADATA_COLUMNS, Tables

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]

DEAD_LETTERS = Table("dead_letters", partitioning=BY_TOPIC)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows, for time-driven jobs."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = (
        rate_reader.options(rowsPerBatch=1, numPartitions=1)
        .load()
        .filter("value < 0")
        .select()
    )
    return union_all(stream, heartbeat_df)


class StreamJob(ABC):
    """Base class for a streaming job that maintains the tables in one output directory.

    A job restarted with the same directory resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(
        self, tables: Tables, out_dir: str | None = None, clock: Clock = wall_clock
    ):
        self.spark = tables.spark
        self.tables = tables
        self.store = Store(self.spark, out_dir)
        self.clock = clock
        self.name = type(self).__name__

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream. Select and filter here, as micro-batches get no pushdown."""

    def prepare(self, commit: Commit) -> None:
        """Seed the tables that need initial data. Runs once per output directory."""

    @abstractmethod
    def process(self, batch: DataFrame, commit: Commit) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, every_seconds: float | None = None) -> StreamingQuery:
        """Start the query in the background, with a fixed-interval or available-now trigger.

        The query can be stopped at any time; an incomplete batch commits nothing to the tables.
        """
        self._once(f"{self.name} prepared", 0, self.prepare)
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option(
                "checkpointLocation", f"{self.store.folder.path}/_progress/{self.name}"
            )
        )
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{every_seconds} seconds").start()

    def drain(self) -> Self:
        """Process all available input, then stop."""
        query = self.start()
        query.awaitTermination()
        if query.id not in self.store.snapshot().marks:
            # No input has arrived yet. Process an empty batch so the tables are still created.
            empty_df = self.spark.createDataFrame([], self.source().schema)
            self._once(f"{self.name} ran empty", 0, partial(self.process, empty_df))
        return self

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Track batches per query ID: if the checkpoint is lost, batch IDs restart under a new one.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._once(query_id, batch_id, partial(self.process, batch))

    def _once(
        self, marker_key: str, batch_id: int, action: Callable[[Commit], None]
    ) -> None:
        if self.store.snapshot().marks.get(marker_key, -1) < batch_id:
            with self.store.commit() as commit:
                action(commit)
                commit.marks[marker_key] = batch_id


class MessageJob(StreamJob):
    """Base class for jobs that consume Kafka topics and dead-letter invalid messages."""

    topics: tuple[str, ...]

    @abstractmethod
    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        """Parse one topic's messages into typed columns, setting ``reason`` on invalid rows."""

    @abstractmethod
    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        """Write one micro-batch's accepted messages, keyed by topic."""

    def source(self) -> DataFrame:
        return union_all(*map(self._decoded_stream, self.topics))

    def process(self, batch: DataFrame, commit: Commit) -> None:
        batch = commit.hold(batch)
        active_topics, accepted = self._report(batch), {}
        for topic in self.topics:
            # A constant false filter lets the optimizer prune downstream work for idle topics.
            predicate = (
                f"kafka_topic = '{topic}' AND reason IS NULL"
                if topic in active_topics
                else "false"
            )
            accepted[topic] = batch.filter(predicate).select(
                *KAFKA_METADATA_COLUMNS, f"{topic}.*"
            )
        rejected_df = batch.filter("reason IS NOT NULL").drop(*self.topics)
        run_concurrently(
            self.spark,
            partial(self.apply, accepted, commit),
            partial(commit.append, DEAD_LETTERS, rejected_df),
        )

    def dead_letters(self) -> DataFrame:
        """Return all rejected messages unchanged, with Kafka metadata and the rejection reason."""
        return self.store.read(DEAD_LETTERS)

    def _decoded_stream(self, topic: str) -> DataFrame:
        """Decode a topic into a struct named after it, keeping raw text only for rejected rows."""
        decoded_df = self.decode(topic, self.tables.message_stream(topic))
        envelope_columns = (*KAFKA_METADATA_COLUMNS, "msg_key", "payload", "reason")
        struct_fields = ", ".join(
            quoted_name(name)
            for name in decoded_df.columns
            if name not in envelope_columns
        )
        return decoded_df.selectExpr(
            *KAFKA_METADATA_COLUMNS,
            "nvl2(reason, msg_key, NULL) AS msg_key",
            "nvl2(reason, payload, NULL) AS payload",
            "reason",
            f"struct({struct_fields}) AS {topic}",
        )

    def _report(self, batch: DataFrame) -> set[str]:
        """Log per-topic counts, which populates the cache, and return topics with valid rows."""
        counts = aggregate(
            batch, ["kafka_topic"], "count(*)", "count(reason)"
        ).collect()
        for topic, received, rejected in counts:
            logger.info(
                "%s: %d messages on %s, %d rejected",
                self.name,
                received,
                topic,
                rejected,
            )
        return {topic for topic, received, rejected in counts if received > rejected}
