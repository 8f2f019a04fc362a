"""Running revenue per customer from the order stream.

Totals are published as messages with a ``key`` and a JSON ``value``. Each is appended exactly once
to the outbox table, and sent at least once to the customer_revenue topic if the bus is live.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.functions.numbers import MONEY_TYPE, cast_money, sum_money
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.ordered import with_running_total
from dockclock.operators.revenue import revenue_snapshots
from dockclock.operators.shop_messages import decode_order_amounts
from dockclock.plans.commerce.revenue import CUSTOMER_REVENUE
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_key_hash
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import lookup_stored_rows
from dockclock.streaming.job import MessageJob, StreamJob

TOPIC = "customer_revenue"
OUTBOX = Table("revenue_outbox")
TOTALS = Table("revenue_totals", ("customer_id",), by_key_hash("customer_id"))

_SNAPSHOT_COLUMNS = ("kafka_partition", "kafka_offset", "customer_id", "total_revenue")


def to_messages(totals: DataFrame) -> DataFrame:
    """Serialize ``customer_id`` and ``total_revenue`` into a message ``key`` and ``value``."""
    return totals.selectExpr(
        "customer_id AS key",
        "to_json(struct(customer_id AS customerId, total_revenue AS totalRevenue)) AS value",
        "* EXCEPT (customer_id, total_revenue)",
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Parse ``customer_id`` and ``total_revenue`` from published messages."""
    total_expr = f"from_json(value, 'totalRevenue {MONEY_TYPE}').totalRevenue"
    return messages.selectExpr(
        "*", "key AS customer_id", f"{total_expr} AS total_revenue"
    )


def _publish_messages(tables: Tables, commit: Commit, messages: DataFrame) -> DataFrame:
    """Append messages to the outbox, publish them, and return the rows as written."""
    commit.append(OUTBOX, messages)
    published = commit.last_written(OUTBOX)
    tables.publish(TOPIC, published)
    return published


class RevenueStream(StreamJob):
    """Publishes the updated total for each customer with orders in a micro-batch.

    The totals are a streaming aggregate, so Spark's state store keeps one row per customer.
    """

    output_mode = "update"

    def source(self) -> DataFrame:
        orders = decode_order_amounts(self.tables.message_stream("orders")).filter(
            "reason IS NULL"
        )
        return aggregate(
            orders,
            ["customer_id"],
            f"{sum_money('amount')} AS total_revenue",
            "count(*) AS message_count",
        )

    def process(self, batch: DataFrame, commit: Commit) -> None:
        _publish_messages(self.tables, commit, to_messages(batch))

    def result(self) -> DataFrame:
        last_published = aggregate(
            self.store.read(OUTBOX),
            ["key"],
            "max(message_count) AS message_count",
            "max_by(value, message_count) AS value",
        )
        return from_messages(last_published).selectExpr(
            "customer_id", "total_revenue", "message_count", "value AS published"
        )


class RevenueSnapshotWriter(MessageJob):
    """Publishes and stores the customer's running total after each order message.

    Within a micro-batch, messages are ordered by Kafka offset, then partition.
    """

    topics = ("orders",)

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        return decode_order_amounts(messages)

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        orders = accepted["orders"]
        # Each customer's stored total has a null offset, so it sorts first and seeds the running sum.
        amounts = commit.hold(
            union_all(orders, lookup_stored_rows(commit, TOTALS, orders))
        )
        totals = aggregate(amounts, TOTALS.keys, f"{sum_money('amount')} AS amount")
        sort_columns = ["kafka_offset", "kafka_partition"]
        running_totals = with_running_total(
            amounts, TOTALS.keys, sort_columns, "amount", "running"
        )
        messages = to_messages(
            running_totals.filter("kafka_offset IS NOT NULL").selectExpr(
                "customer_id",
                f"{cast_money('running')} AS total_revenue",
                *sort_columns,
                "received_at",
            )
        )
        snapshots = from_messages(
            _publish_messages(self.tables, commit, messages)
        ).selectExpr(*_SNAPSHOT_COLUMNS, "received_at AS snapshot_ts")
        run_concurrently(
            self.spark,
            partial(commit.upsert, TOTALS, totals),
            partial(commit.append, CUSTOMER_REVENUE, snapshots),
        )

    def result(self) -> DataFrame:
        streamed = self.store.read(CUSTOMER_REVENUE).filter("kafka_offset IS NOT NULL")
        return streamed.select(*_SNAPSHOT_COLUMNS, "snapshot_ts")


class RevenueHistory(RevenueSnapshotWriter):
    """Backfills the revenue history from stored orders once, then appends streamed snapshots.

    Streamed totals start from zero. Backfilled snapshots have no Kafka partition or offset.
    """

    def prepare(self, commit: Commit) -> None:
        commit.replace(CUSTOMER_REVENUE, revenue_snapshots(self.tables["shop_orders"]))

    def result(self) -> DataFrame:
        return self.store.read(CUSTOMER_REVENUE).select(
            "customer_id",
            "snapshot_ts",
            "kafka_partition",
            "kafka_offset",
            "total_revenue",
        )


def revenue_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Aggregate pending order messages and return each customer's latest published total."""
    return RevenueStream(Tables(spark, data_dir), out_dir).drain().result()


def revenue_snapshot_writer(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Store a revenue snapshot per pending order message and return all streamed snapshots."""
    return RevenueSnapshotWriter(Tables(spark, data_dir), out_dir).drain().result()


def revenue_history_handover(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Backfill the revenue history, process pending order messages, and return the full history."""
    return RevenueHistory(Tables(spark, data_dir), out_dir).drain().result()
