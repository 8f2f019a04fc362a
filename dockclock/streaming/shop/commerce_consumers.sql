-- uses: message_members, order_messages, payment_messages
-- uses: customer_consumer, order_consumer, payment_consumer
WITH tallies (kafka_topic, accepted, stored_rows, table_rows) AS (
  SELECT 'customers', count(*),
    (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM customer_consumer)
  FROM message_members
  WHERE kafka_topic = 'customers' AND json_type(body, 'address') = 'OBJECT'
    AND list_has_all(map_keys(texts), ['customerId', 'name', 'email'])
    AND try_cast(texts['createdAt'] AS TIMESTAMPTZ) IS NOT NULL
  UNION ALL
  SELECT 'orders', count(*),
    (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM order_consumer)
  FROM order_messages
  UNION ALL
  SELECT 'payments', count(*),
    (SELECT count(*) FROM shop_payments), (SELECT count(*) FROM payment_consumer)
  FROM payment_messages
)
SELECT kafka_topic, coalesce(n, 0) AS message_count, message_count - accepted AS rejected_count,
  table_rows - stored_rows AS inserted_count, accepted - inserted_count AS updated_count, table_rows
FROM tallies
LEFT JOIN (SELECT kafka_topic, count(*) AS n FROM bus_messages GROUP BY ALL) USING (kafka_topic)
