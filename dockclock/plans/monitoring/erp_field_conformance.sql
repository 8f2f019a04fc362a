-- uses: erp_message_fields, declared_field_types, parsed_messages
WITH sent AS (
  SELECT kafka_topic, field_name, count(*) FILTER (kind != 'NULL') AS filled,
    count(*) FILTER (kind != 'NULL' AND NOT fits) AS wrong
  FROM erp_message_fields
  WHERE side = 'value'
  GROUP BY ALL
),
objects AS (SELECT kafka_topic, count(body) AS messages FROM parsed_messages GROUP BY ALL)
SELECT kafka_topic, field_name, field_type AS declared_type, coalesce(filled, 0) AS filled_count,
  coalesce(messages, 0) - filled_count AS empty_count, coalesce(wrong, 0) AS wrong_type_count
FROM sent
FULL JOIN (FROM declared_field_types WHERE side = 'value') USING (kafka_topic, field_name)
LEFT JOIN objects USING (kafka_topic)
WHERE kafka_topic IN ('oeordh', 'oeordl', 'wmopckh', 'otslog', 'dl_rte', 'ship_code')
