SELECT DISTINCT customer_id, order_date AS snapshot_ts,
  (sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date))::DECIMAL(18, 2)
    AS total_revenue
FROM shop_orders
