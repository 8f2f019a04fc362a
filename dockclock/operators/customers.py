"""Rankings and lookups that join the shop's customers with their orders.

Orders can be heavily skewed toward one customer, so totals are pre-aggregated per customer before
the join. Outputs that need every order salt the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.numbers import sum_money
from dockclock.operators.commerce import IS_COMPLETED
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.ordered import with_row_number, get_top_n, get_top_n_per_group
from dockclock.operators.skew import join_salted
from dockclock.session import checkpoint_frame

ORDERS_PER_PAGE = 20_000


def aggregate_customer_spend(
    customers: DataFrame, orders: DataFrame, top: int
) -> DataFrame:
    """Return each customer's order count and spend, with ``top_place`` set for the top spenders."""
    customer_totals = aggregate(
        orders,
        ["customer_id"],
        "count(*) AS placed",
        f"{sum_money('total_amount')} AS total_spent",
    )
    customer_spend = customers.join(customer_totals, "customer_id", "left").selectExpr(
        "customer_id",
        "name",
        "email",
        "coalesce(placed, 0) AS order_count",
        "total_spent",
    )
    top_spenders = get_top_n(
        customer_spend.filter("order_count > 0"),
        [F.desc("total_spent"), "customer_id"],
        top,
    ).selectExpr("customer_id", "row_no AS top_place")
    return customer_spend.join(top_spenders, "customer_id", "left")


def get_top_paying_names(
    customers: DataFrame, payments: DataFrame, count: int
) -> DataFrame:
    """Return the top names by completed payments, combining customers who share a name."""
    payment_totals = aggregate(
        payments.filter(IS_COMPLETED), ["customer_id"], "sum(amount) AS paid"
    )
    totals_by_name = aggregate(
        payment_totals.join(customers, "customer_id"),
        ["name AS customer_name"],
        f"{sum_money('paid')} AS total_spent",
    )
    top_names = get_top_n(
        totals_by_name, [F.desc("total_spent"), "customer_name"], count
    )
    return top_names.select("row_no", "customer_name", "total_spent")


def get_top_locations(customers: DataFrame, orders: DataFrame, count: int) -> DataFrame:
    """Return the top countries and cities by order count. Cities with no orders may appear."""
    order_counts = aggregate(orders, ["customer_id"], "count(*) AS placed")
    customer_locations = customers.join(order_counts, "customer_id", "left").unpivot(
        "placed", ["country", "city"], "place_kind", "place_name"
    )
    location_counts = aggregate(
        customer_locations,
        ["place_kind", "place_name"],
        "coalesce(sum(placed), 0) AS order_count",
    ).filter("place_kind = 'city' OR order_count > 0")
    sort_order = [F.desc("order_count"), F.asc_nulls_last("place_name")]
    top_locations = get_top_n_per_group(
        location_counts, ["place_kind"], sort_order, count
    )
    return top_locations.select("place_kind", "row_no", "place_name", "order_count")


def aggregate_by_country(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate known customers' orders and completed revenue by country, ranked by order count."""
    metric_columns = ("order_count", "completed_orders", "revenue")
    count_exprs = ("1 AS order_count", f"int({IS_COMPLETED}) AS completed_orders")
    activity = union_all(
        orders.selectExpr("customer_id", *count_exprs),
        payments.filter(IS_COMPLETED).selectExpr("customer_id", "amount AS revenue"),
    )
    customer_totals = aggregate(
        activity,
        ["customer_id"],
        *(f"sum({name}) AS {name}" for name in metric_columns),
    )
    country_totals = aggregate(
        customers.join(customer_totals, "customer_id"),
        ["country"],
        "coalesce(sum(order_count), 0) AS order_count",
        "coalesce(sum(completed_orders), 0) AS completed_orders",
        f"{sum_money('revenue')} AS revenue",
    )
    ranked = with_row_number(
        country_totals, [], [F.desc("order_count"), F.asc_nulls_last("country")]
    )
    return ranked.select("row_no", "country", *metric_columns)


def with_customer_name(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name`` to orders, dropping those with no matching customer."""
    return orders.join(
        customers.selectExpr("customer_id", "name AS customer_name"), "customer_id"
    )


def _get_latest_named_orders(
    orders: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return a superset of the latest ``count`` orders that have a matching customer.

    Nearly all orders match, so join only the most recent ones first, and fall back to joining all
    orders if that yields too few rows.
    """
    latest_orders = orders.orderBy(F.desc("order_date"), "order_id").limit(10 * count)
    matched_orders = checkpoint_frame(with_customer_name(latest_orders, customers))
    return (
        matched_orders
        if matched_orders.count() >= count
        else with_customer_name(orders, customers)
    )


def get_recent_records(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    record_count: int,
    customer_count: int,
) -> DataFrame:
    """Return four top-N lists: newest orders, newest payments, and newest and oldest customers."""
    order_rows = _get_latest_named_orders(orders, customers, record_count).selectExpr(
        "order_id AS record_id",
        "order_date AS record_ts",
        "customer_name",
        "total_amount AS amount",
        "status",
    )
    payment_rows = payments.selectExpr(
        "payment_id AS record_id",
        "transaction_date AS record_ts",
        "amount",
        "status",
        "payment_method",
        "concat(card_type, ' ****', last_4_digits) AS card",
    )
    customer_rows = customers.filter("created_at IS NOT NULL").selectExpr(
        "customer_id AS record_id", "created_at AS record_ts", "name AS customer_name"
    )
    newest_first = [F.desc("record_ts"), "record_id"]
    oldest_first = ["record_ts", "record_id"]
    top_n_lists = {
        "orders": get_top_n(order_rows, newest_first, record_count),
        "payments": get_top_n(payment_rows, newest_first, record_count),
        "newest_customers": get_top_n(customer_rows, newest_first, customer_count),
        "oldest_customers": get_top_n(customer_rows, oldest_first, customer_count),
    }
    return union_all(
        *(
            df.selectExpr(f"'{name}' AS list_name", "row_no", "* EXCEPT (row_no)")
            for name, df in top_n_lists.items()
        )
    )


def build_item_details(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Inner-join items to their order and customer, and add the line total."""
    customer_names = customers.selectExpr("customer_id", "name AS customer_name")
    order_headers = orders.select("order_id", "customer_id", "order_date")
    customer_orders = join_salted(order_headers, customer_names, ["customer_id"])
    return join_salted(items, customer_orders, ["order_id"]).selectExpr(
        "id AS item_id",
        "order_date",
        "order_id",
        "customer_name",
        "product_name",
        "quantity",
        "price",
        "CAST(quantity * price AS DECIMAL(21, 2)) AS item_total",
    )


def build_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's orders, numbered newest first.

    A customer with no orders gets one row numbered 0. The join key includes a page number, which
    spreads a skewed customer's orders across many tasks.
    """
    order_counts = aggregate(orders, ["customer_id"], "count(*) AS placed")
    last_page = f"coalesce(placed, 0) DIV {ORDERS_PER_PAGE}"
    customer_pages = customers.join(order_counts, "customer_id", "left").selectExpr(
        "customer_id",
        "name",
        "email",
        "placed",
        f"explode(sequence(0, {last_page})) AS page",
    )
    numbered_orders = with_row_number(
        orders, ["customer_id"], [F.desc("order_date"), "order_id"]
    )
    paged_orders = numbered_orders.selectExpr(
        "*", f"row_no DIV {ORDERS_PER_PAGE} AS page"
    )
    return customer_pages.join(
        paged_orders, ["customer_id", "page"], "left"
    ).selectExpr(
        "customer_id",
        "coalesce(row_no, 0) AS order_seq",
        "name",
        "email",
        "coalesce(placed, 0) AS order_count",
        "order_id",
        "total_amount",
        "status",
        "order_date",
    )
