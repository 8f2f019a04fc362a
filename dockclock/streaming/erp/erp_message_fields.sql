-- uses: parsed_messages, declared_field_types
WITH fields AS (
  SELECT *, 'value' AS side, body AS doc, unnest(json_keys(body)) AS field_name FROM parsed_messages
  UNION ALL
  SELECT *, 'key', key_body, unnest(json_keys(key_body)) FROM parsed_messages
)
SELECT kafka_topic, kafka_partition, kafka_offset, side, field_name, field_type,
  json_type(doc, field_name) AS kind,
  doc ->> field_name AS content,
  CASE field_type
    WHEN 'int' THEN kind LIKE '%INT' AND try_cast(content AS INT) IS NOT NULL
    WHEN 'long' THEN kind LIKE '%INT' AND try_cast(content AS BIGINT) IS NOT NULL
    WHEN 'double' THEN kind LIKE '%INT' OR kind = 'DOUBLE'
    WHEN 'string' THEN kind = 'VARCHAR'
    WHEN 'boolean' THEN kind = 'BOOLEAN'
  END AS fits
FROM fields
LEFT JOIN declared_field_types USING (kafka_topic, side, field_name)
WHERE kafka_topic IN ('oeordh', 'oeordl', 'wmopckh', 'otslog', 'dl_rte', 'ship_code')
