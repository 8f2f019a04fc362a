SELECT order_date::DATE AS order_day, count(*) AS order_count,
  (round(sum(total_amount * 100)::BIGINT / count(*)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM shop_orders
GROUP BY ALL
