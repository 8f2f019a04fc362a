-- uses: order_messages, payment_messages
SELECT date_trunc('minute', ts) AS minute_start, count(order_id) AS order_count,
  coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
FROM (
  SELECT DISTINCT order_id, order_date AS ts FROM order_messages
  UNION ALL BY NAME
  SELECT transaction_date AS ts, arg_min(amount, bus_position) AS amount
  FROM payment_messages
  GROUP BY payment_id, transaction_date
  HAVING arg_max(status, bus_position) = 'completed'
)
GROUP BY ALL
