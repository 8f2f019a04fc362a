-- uses: message_members
SELECT kafka_partition, kafka_offset, customer_id,
  (sum(amount) OVER (PARTITION BY customer_id ORDER BY bus_position))::DECIMAL(18, 2)
    AS total_revenue,
  received_at AS snapshot_ts
FROM (
  SELECT *, texts['customerId'] AS customer_id,
    try_cast(numbers['totalAmount'] AS DECIMAL(10, 2)) AS amount
  FROM message_members
)
WHERE kafka_topic = 'orders' AND customer_id IS NOT NULL AND amount IS NOT NULL
