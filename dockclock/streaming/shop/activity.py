"""Real-time metrics that combine the order and payment topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators import commerce, shop_messages
from dockclock.operators.keyed import anti_join, union_all
from dockclock.operators.payment_delays import compute_payment_delays
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_key_hash
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import Dirs, Tables
from dockclock.streaming.incremental import ChangeSet, adjust_totals, revise
from dockclock.streaming.job import MessageJob
from dockclock.streaming.shop.consumers import ORDERS, PAYMENTS, apply_versions

MINUTE_ACTIVITY = Table("minute_activity", ("minute_start",))
SEEN_ORDERS = Table("seen_orders", ("order_id", "order_date"), by_key_hash("order_id"))
SEEN_PAYMENTS = Table(
    "seen_payments",
    ("order_id", "payment_id", "transaction_date"),
    by_key_hash("order_id"),
)
MATCHES = Table("order_payment_matches")


class _OrderPaymentJob(MessageJob):
    topics = ("orders", "payments")

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        return shop_messages.DECODERS[topic](messages).drop("items")


class MinuteActivity(_OrderPaymentJob):
    """Maintains per-minute order counts and revenue from completed payments.

    When an order or payment changes, its previous contribution is retracted and the new one added,
    so a payment that completes and later fails has no net effect on the totals.
    """

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        def upsert_topic(topic: str, table: Table) -> ChangeSet:
            rows = shop_messages.with_kafka_positions(accepted[topic])
            return revise(commit, table, rows, partial(apply_versions, table))

        order_changes, payment_changes = run_concurrently(
            self.spark,
            partial(upsert_topic, "orders", ORDERS),
            partial(upsert_topic, "payments", PAYMENTS),
        )
        adjust_totals(
            commit,
            MINUTE_ACTIVITY,
            withdrawn=commerce.minute_activity(
                order_changes.before, payment_changes.before
            ),
            added=commerce.minute_activity(order_changes.after, payment_changes.after),
        )

    def result(self) -> DataFrame:
        return self.store.read(MINUTE_ACTIVITY).drop("payment_count")


class PaymentMatcher(_OrderPaymentJob):
    """Joins completed payments to their orders, regardless of arrival order or delay.

    A match is emitted by the micro-batch in which the second side of the join arrives.
    """

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        orders = accepted["orders"].select(*SEEN_ORDERS.keys)
        payments = (
            accepted["payments"]
            .filter(commerce.IS_COMPLETED)
            .select(*SEEN_PAYMENTS.keys)
        )
        affected_order_ids = union_all(orders, payments).select("order_id")

        def get_existing_and_new_rows(
            table: Table, rows: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            existing_df = (
                commit.hold(commit.lookup(table, affected_order_ids))
                if table in commit
                else rows.limit(0)
            )
            return existing_df, commit.hold(
                anti_join(rows.distinct(), existing_df, table.keys)
            )

        existing_orders, new_orders = get_existing_and_new_rows(SEEN_ORDERS, orders)
        existing_payments, new_payments = get_existing_and_new_rows(
            SEEN_PAYMENTS, payments
        )
        matches = union_all(
            compute_payment_delays(
                new_orders, union_all(existing_payments, new_payments)
            ),
            compute_payment_delays(existing_orders, new_payments),
        )
        run_concurrently(
            self.spark,
            partial(commit.append, SEEN_ORDERS, new_orders),
            partial(commit.append, SEEN_PAYMENTS, new_payments),
            partial(commit.append, MATCHES, matches),
        )

    def result(self) -> DataFrame:
        return self.store.read(MATCHES)


def commerce_minute_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending orders and payments and return order counts and revenue per minute."""
    return MinuteActivity(Tables(spark, data_dir), out_dir).drain().result()


def order_payment_match_stream(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Consume pending orders and payments and return all matches with their payment delay."""
    return PaymentMatcher(Tables(spark, data_dir), out_dir).drain().result()
