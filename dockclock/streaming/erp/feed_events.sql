-- uses: accepted_erp_messages
SELECT wholes['branch'] AS olbran, wholes['order_number'] AS olord,
  CASE WHEN regexp_full_match(texts['order_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN replace(texts['order_date'], '-', '')::INT
  END AS olodat,
  texts['event_code'] AS oltran,
  CASE WHEN regexp_full_match(texts['event_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN replace(texts['event_date'], '-', '')::INT
  END AS oltdat,
  texts['event_time'] AS olttim, texts['source_system'] AS source_system,
  kafka_topic, kafka_partition, kafka_offset, received_at
FROM accepted_erp_messages
WHERE kafka_topic = 'otslog'
