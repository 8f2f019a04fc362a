"""Live Kafka source that replaces the message archive. Requires Spark's Kafka connector package."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.sources.registry import SchemaRegistry
from dockclock.sources.tables import KAFKA_METADATA_COLUMNS, Dirs, Tables
from dockclock.sources.wire import to_json_messages, decode_frames

MESSAGES_PER_BATCH = 5_000_000


class KafkaTables(Tables):
    """Reads stored tables from a data directory and message streams from a Kafka cluster.

    ``first_start`` is 'latest' or 'earliest' and applies only to jobs without a checkpoint.
    Topics registered in ``wire_schemas`` use the binary wire format; all others use JSON. A backlog
    is processed in micro-batches of at most ``messages_per_batch`` messages per topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Dirs,
        bootstrap_servers: str,
        first_start: str = "earliest",
        wire_schemas: SchemaRegistry | None = None,
        messages_per_batch: int = MESSAGES_PER_BATCH,
    ):
        super().__init__(spark, data_dir)
        self.wire_schemas = wire_schemas
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self.options = self.connection | {
            "startingOffsets": first_start,
            "maxOffsetsPerTrigger": messages_per_batch,
            "minPartitions": spark.sparkContext.defaultParallelism,
        }

    def records(self, topic: str) -> DataFrame:
        """Read a topic as a stream of raw Kafka records."""
        return (
            self.spark.readStream.format("kafka")
            .options(**self.options, subscribe=topic)
            .load()
        )

    def publish(self, topic: str, messages_df: DataFrame) -> None:
        writer = messages_df.select("key", "value").write.format("kafka")
        writer.options(**self.connection, topic=topic).save()

    def message_stream(self, topic: str) -> DataFrame:
        messages_df = self.records(topic).selectExpr(
            f"'{topic}' AS kafka_topic",
            "bigint(partition) AS kafka_partition",
            "offset AS kafka_offset",
            "timestamp AS received_at",
            "key AS msg_key",
            "value AS payload",
        )
        if self.wire_schemas and self.wire_schemas.history(topic, "value"):
            return to_json_messages(
                decode_frames(messages_df, self.wire_schemas, topic)
            )
        return messages_df.selectExpr(
            *KAFKA_METADATA_COLUMNS, "string(msg_key)", "string(payload)"
        )
