SELECT customer_id,
  count(order_id) OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id) AS order_seq,
  name, email,
  count(order_id) OVER (PARTITION BY customer_id) AS order_count,
  order_id, total_amount, status, order_date
FROM shop_customers
LEFT JOIN shop_orders USING (customer_id)
