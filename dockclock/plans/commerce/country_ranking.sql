-- uses: report_period
SELECT row_number() OVER (ORDER BY order_count DESC, country NULLS LAST) AS row_no, *
FROM (
  SELECT country, count(order_date) AS order_count,
    count(order_date) FILTER (status = 'completed') AS completed_orders,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
  FROM (FROM shop_orders UNION ALL BY NAME FROM shop_payments WHERE status = 'completed')
  JOIN shop_customers USING (customer_id)
  JOIN report_period ON coalesce(order_date, transaction_date) BETWEEN first_ts AND last_ts
  GROUP BY country
)
