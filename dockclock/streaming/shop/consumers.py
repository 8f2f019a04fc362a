"""Consumers that upsert the shop's customers, orders and payments.

A new key inserts the full row, while an existing key updates only selected columns. Each row
records the Kafka positions of its first and last message, so the result is unaffected by
out-of-order delivery or a topic replay.
"""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockclock.defaults import SIX_MONTHS_TO_NEXT_DAY
from dockclock.functions.filters import TimeRange
from dockclock.operators import shop_messages
from dockclock.operators.keyed import (
    aggregate,
    merge_row_versions,
    anti_join,
    union_all,
)
from dockclock.plans.commerce.reports import country_ranking
from dockclock.session import new_work_dir, run_concurrently
from dockclock.sources.partitions import by_key_hash, by_month
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import lookup_stored_rows
from dockclock.streaming.job import DEAD_LETTERS, Clock, MessageJob, wall_clock

CUSTOMERS = Table("shop_customers", ("customer_id",), by_key_hash("customer_id"))
ORDERS = Table("shop_orders", ("order_id", "order_date"), by_month("order_date"))
PAYMENTS = Table(
    "shop_payments", ("payment_id", "transaction_date"), by_month("transaction_date")
)
# Items ingested from Kafka are numbered within their order. Seeded items have a null item_no.
ORDER_ITEMS = Table(
    "shop_order_items", ("order_id", "item_no"), by_key_hash("order_id")
)
# One row per micro-batch, counting how many accepted messages were inserts and how many updates.
LEDGER = Table("ledger")

# Columns that a message may update in an existing row.
UPDATED_COLUMNS = {
    CUSTOMERS: ("name", "email"),
    ORDERS: ("status",),
    PAYMENTS: ("status",),
}


def apply_versions(table: Table, versions: DataFrame) -> DataFrame:
    """Merge a shop table's row versions into one current row per key."""
    return merge_row_versions(versions, table.keys, UPDATED_COLUMNS.get(table, ()))


class ShopConsumer(MessageJob):
    """Upserts one topic into ``table``. Output tables are seeded from the source tables."""

    table: Table
    other_tables: tuple[Table, ...] = ()

    def check_tables(self) -> None:
        """Raise if a table (or its source, before seeding) has missing or mistyped columns."""
        snapshot = self.store.snapshot()
        for table in (self.table, *self.other_tables):
            if table in snapshot:
                actual_schema = snapshot.schema(table)
            else:
                actual_schema = self.spark.read.parquet(
                    self.tables.path(table.name)
                ).schema
            actual_types = {field.name: field.dataType for field in actual_schema}
            mismatched_fields = [
                field.simpleString()
                for field in self.tables.schema(table.name)
                if actual_types.get(field.name) != field.dataType
            ]
            if mismatched_fields:
                raise ValueError(
                    f"table {table.name} lacks {', '.join(mismatched_fields)}"
                )

    def prepare(self, commit: Commit) -> None:
        seed_tasks = (
            partial(commit.replace, table, self.tables[table.name])
            for table in (self.table, *self.other_tables)
        )
        run_concurrently(self.spark, *seed_tasks)

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        return shop_messages.DECODERS[topic](messages)

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        [messages] = accepted.values()
        incoming_df = shop_messages.with_kafka_positions(messages.drop("items"))
        existing_df = commit.hold(lookup_stored_rows(commit, self.table, incoming_df))
        run_concurrently(
            self.spark,
            partial(
                commit.upsert,
                self.table,
                apply_versions(self.table, union_all(existing_df, incoming_df)),
            ),
            partial(commit.append, LEDGER, self._tally(incoming_df, existing_df)),
        )

    def _tally(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        versions = union_all(
            incoming_df.selectExpr(*self.table.keys, "true AS is_message"), existing_df
        )
        counts_per_key = aggregate(
            versions,
            self.table.keys,
            "count(is_message) AS messages",
            "count(*) AS versions",
        )
        return counts_per_key.selectExpr(
            "count_if(messages = versions) AS inserted_count",
            "coalesce(sum(messages), 0) - count_if(messages = versions) AS updated_count",
        )

    def result(self) -> DataFrame:
        rows = self.store.read(self.table).drop("first_seen", "last_seen")
        return rows.selectExpr(
            *self.table.keys, f"* EXCEPT ({', '.join(self.table.keys)})"
        )

    def balance(self) -> DataFrame:
        """Return one reconciliation row with cumulative message counts and the table row count."""
        snapshot = self.store.snapshot()
        return union_all(
            snapshot.read(LEDGER),
            snapshot.read(DEAD_LETTERS).selectExpr("count(*) AS rejected_count"),
            snapshot.read(self.table).selectExpr("count(*) AS table_rows"),
        ).selectExpr(
            f"'{self.topics[0]}' AS kafka_topic",
            "sum(rejected_count) + sum(inserted_count) + sum(updated_count) AS message_count",
            *(
                f"sum({name}) AS {name}"
                for name in (
                    "rejected_count",
                    "inserted_count",
                    "updated_count",
                    "table_rows",
                )
            ),
        )


class CustomerConsumer(ShopConsumer):
    """Upserts customers, updating only the name and email of existing rows."""

    topics = ("customers",)
    table = CUSTOMERS


class PaymentConsumer(ShopConsumer):
    """Upserts payments, updating only the status of existing rows."""

    topics = ("payments",)
    table = PAYMENTS


class OrderConsumer(ShopConsumer):
    """Upserts orders and their items in one commit, updating only the status of existing orders."""

    topics = ("orders",)
    table = ORDERS
    other_tables = (ORDER_ITEMS,)

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        run_concurrently(
            self.spark,
            partial(super().apply, accepted, commit),
            partial(self._store_items, accepted["orders"], commit),
        )

    def _store_items(self, orders: DataFrame, commit: Commit) -> None:
        """Upsert the earliest version of each line item, skipping orders that have seeded items."""
        incoming_df = shop_messages.explode_order_items(
            shop_messages.with_kafka_positions(orders)
        )
        existing_df = union_all(
            commit.lookup(ORDER_ITEMS, orders.select("order_id")), incoming_df.limit(0)
        )
        item_keys = existing_df.selectExpr(
            *ORDER_ITEMS.keys, "first_seen AS known_since"
        )
        existing_keys = commit.hold(item_keys.distinct())
        items = apply_versions(ORDER_ITEMS, incoming_df)
        items = anti_join(items, existing_keys.filter("item_no IS NULL"), ["order_id"])
        items = anti_join(
            items, existing_keys, ORDER_ITEMS.keys, "known_since <= first_seen"
        )
        commit.upsert(ORDER_ITEMS, items)

    def added_items(self) -> DataFrame:
        """Return the order items ingested from Kafka."""
        items = self.store.read(ORDER_ITEMS).filter("item_no IS NOT NULL")
        return items.select(
            *ORDER_ITEMS.keys, "product_id", "product_name", "price", "quantity"
        )


class ShopConsumers:
    """Runs the three consumers concurrently, each with its own output directory and checkpoint."""

    def __init__(
        self, tables: Tables, out_dir: str | None = None, clock: Clock = wall_clock
    ):
        self.spark = tables.spark
        base_dir = out_dir or new_work_dir(self.spark)
        self.consumers = [
            consumer_cls(tables, f"{base_dir}/{consumer_cls.topics[0]}", clock)
            for consumer_cls in (CustomerConsumer, OrderConsumer, PaymentConsumer)
        ]

    def start(self, every_seconds: float | None = None) -> list[StreamingQuery]:
        """Validate all table schemas, then start the consumers in the background."""
        self._check_tables()
        return run_concurrently(
            self.spark, *(partial(c.start, every_seconds) for c in self.consumers)
        )

    def drain(self) -> Self:
        """Validate all table schemas, then consume all pending messages."""
        self._check_tables()
        run_concurrently(self.spark, *(consumer.drain for consumer in self.consumers))
        return self

    def result(self) -> DataFrame:
        """Return the rejected, inserted and updated message counts for each topic."""
        return union_all(*(consumer.balance() for consumer in self.consumers))

    def _check_tables(self) -> None:
        run_concurrently(
            self.spark, *(consumer.check_tables for consumer in self.consumers)
        )


def customer_consumer(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending customer messages and return the customers table."""
    return CustomerConsumer(Tables(spark, data_dir), out_dir).drain().result()


def order_consumer(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending order messages and return the orders table."""
    return OrderConsumer(Tables(spark, data_dir), out_dir).drain().result()


def order_items_consumer(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending order messages and return the deduplicated items ingested from Kafka."""
    return OrderConsumer(Tables(spark, data_dir), out_dir).drain().added_items()


def payment_consumer(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending payment messages and return the payments table."""
    return PaymentConsumer(Tables(spark, data_dir), out_dir).drain().result()


def commerce_consumers(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Run all three shop consumers on pending messages and return their reconciliation counts."""
    return ShopConsumers(Tables(spark, data_dir), out_dir).drain().result()


def shop_feed_to_dashboard(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    period: TimeRange = SIX_MONTHS_TO_NEXT_DAY,
) -> DataFrame:
    """Consume pending shop messages and return the country ranking from the updated tables."""
    tables = Tables(spark, data_dir)
    output_dirs = [
        consumer.store.folder.path
        for consumer in ShopConsumers(tables, out_dir).drain().consumers
    ]
    return country_ranking(spark, [tables.folder, *output_dirs], period)
