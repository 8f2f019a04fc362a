SELECT breakdown, category, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM (
  SELECT 'order_status' AS breakdown, status AS category, total_amount AS amount FROM shop_orders
  UNION ALL
  SELECT 'payment_status', status, amount FROM shop_payments
  UNION ALL
  SELECT 'payment_method', payment_method, amount FROM shop_payments
)
GROUP BY ALL
