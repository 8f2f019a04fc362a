SELECT table_name, ts::DATE AS stored_day, count(*) AS row_count,
  sum(amount)::DECIMAL(18, 2) AS total_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
  SELECT 'orders' AS table_name, order_date AS ts, total_amount AS amount FROM shop_orders
  UNION ALL
  SELECT 'payments', transaction_date, amount FROM shop_payments
)
GROUP BY ALL
