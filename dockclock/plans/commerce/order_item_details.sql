SELECT id AS item_id, order_date, order_id, name AS customer_name, product_name, quantity, price,
  (price::DECIMAL(21, 2) * quantity)::DECIMAL(21, 2) AS item_total
FROM shop_order_items
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
