SELECT order_date::DATE AS order_day, count(*) AS pair_count,
  avg(date_sub('hour', order_date::TIMESTAMP, transaction_date::TIMESTAMP)) AS avg_delay_hours
FROM shop_orders
JOIN shop_payments p USING (order_id)
WHERE p.status = 'completed'
GROUP BY ALL
