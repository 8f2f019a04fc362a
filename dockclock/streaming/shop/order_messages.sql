-- uses: message_members
WITH decoded AS (
  SELECT bus_position, texts['orderId'] AS order_id, texts['customerId'] AS customer_id,
    try_cast(texts['orderDate'] AS TIMESTAMPTZ) AS order_date,
    try_cast(numbers['totalAmount'] AS DECIMAL(10, 2)) AS total_amount, texts['status'] AS status,
    json_extract(body, '$.items[*]') AS items
  FROM message_members
  WHERE kafka_topic = 'orders' AND json_type(body, 'items') = 'ARRAY'
)
SELECT *
FROM decoded
WHERE COLUMNS(*) IS NOT NULL
  AND len(items) = len([
    item FOR item IN items
    IF json_type(item, 'productId') = 'VARCHAR' AND json_type(item, 'productName') = 'VARCHAR'
      AND json_type(item, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND try_cast(item ->> 'price' AS DECIMAL(10, 2)) IS NOT NULL
      AND json_type(item, 'quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND try_cast(item ->> 'quantity' AS INT) = try_cast(item ->> 'quantity' AS DOUBLE)
  ])
