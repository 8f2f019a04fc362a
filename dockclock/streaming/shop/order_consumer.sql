-- uses: order_messages
SELECT order_id, order_date, customer_id, total_amount,
  first(status) OVER (versions ORDER BY bus_position DESC NULLS LAST) AS status
FROM (FROM shop_orders UNION ALL BY NAME FROM order_messages)
WINDOW versions AS (PARTITION BY order_id, order_date)
QUALIFY row_number() OVER (versions ORDER BY bus_position NULLS FIRST) = 1
