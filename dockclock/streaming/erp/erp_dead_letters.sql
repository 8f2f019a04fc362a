-- uses: parsed_messages, erp_message_fields, declared_field_types
WITH findings AS (
  SELECT kafka_topic, kafka_partition, kafka_offset,
    count(*) FILTER (side = 'value' AND kind != 'NULL' AND NOT fits) AS mistyped,
    count(*) FILTER (
      side = 'key' AND fits
      AND (field_type != 'double' OR try_cast(content AS BIGINT) = try_cast(content AS DOUBLE))
    ) AS good_keys
  FROM erp_message_fields
  GROUP BY ALL
),
needs AS (
  SELECT kafka_topic, count(*) AS needed_keys
  FROM declared_field_types
  WHERE side = 'key'
  GROUP BY ALL
)
SELECT kafka_topic, kafka_partition, kafka_offset, received_at, msg_key, payload,
  CASE
    WHEN payload IS NULL THEN 'empty'
    WHEN body IS NULL THEN 'malformed'
    WHEN mistyped > 0 THEN 'type'
    WHEN kafka_topic != 'otslog' AND (key_body IS NULL OR coalesce(good_keys, 0) < needed_keys)
      THEN 'key'
  END AS reason
FROM parsed_messages
LEFT JOIN findings USING (kafka_topic, kafka_partition, kafka_offset)
LEFT JOIN needs USING (kafka_topic)
WHERE kafka_topic IN ('oeordh', 'oeordl', 'wmopckh', 'otslog', 'dl_rte', 'ship_code')
  AND reason IS NOT NULL
