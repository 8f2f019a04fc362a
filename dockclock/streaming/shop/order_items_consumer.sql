-- uses: order_messages
SELECT order_id, item_no, item ->> 'productId' AS product_id,
  item ->> 'productName' AS product_name, (item ->> 'price')::DECIMAL(10, 2) AS price,
  (item ->> 'quantity')::INT AS quantity
FROM (
  SELECT order_id, bus_position, unnest(items) AS item,
    generate_subscripts(items, 1)::INT AS item_no
  FROM order_messages
  ANTI JOIN shop_order_items USING (order_id)
)
QUALIFY row_number() OVER (PARTITION BY order_id, item_no ORDER BY bus_position) = 1
