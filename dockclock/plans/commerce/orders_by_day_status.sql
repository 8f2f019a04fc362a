SELECT order_date::DATE AS order_day, status, count(*) AS order_count
FROM shop_orders
GROUP BY ALL
