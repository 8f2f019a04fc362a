SELECT kafka_topic, kafka_partition, count(*) AS message_count,
  min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  max(received_at) AS latest_received_at,
  (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY kafka_topic)) / 100)::DECIMAL(5, 2)
    AS topic_share_pct
FROM bus_messages
GROUP BY kafka_topic, kafka_partition
