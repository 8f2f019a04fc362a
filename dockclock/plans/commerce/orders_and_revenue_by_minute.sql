SELECT minute_start, coalesce(n, 0) AS order_count, coalesce(paid, 0)::DECIMAL(18, 2) AS revenue
FROM (
  SELECT date_trunc('minute', order_date) AS minute_start, count(*) AS n
  FROM shop_orders
  GROUP BY 1
)
FULL JOIN (
  SELECT date_trunc('minute', transaction_date) AS minute_start, sum(amount) AS paid
  FROM shop_payments
  WHERE status = 'completed'
  GROUP BY 1
) USING (minute_start)
