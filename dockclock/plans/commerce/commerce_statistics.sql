SELECT
  (SELECT count(*) FROM shop_customers) AS customer_count,
  (SELECT count(*) FROM shop_orders) AS order_count,
  (SELECT count(*) FROM shop_order_items) AS item_count,
  count(*) AS payment_count,
  coalesce(sum(amount) FILTER (status = 'completed'), 0)::DECIMAL(18, 2) AS total_revenue,
  avg(amount) FILTER (status = 'completed') AS avg_transaction,
  (SELECT coalesce(avg(total_amount), 0) FROM shop_orders) AS avg_order_value
FROM shop_payments
