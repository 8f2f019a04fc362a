SELECT *,
  (kafka_offset, kafka_partition) AS bus_position,
  CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS body,
  CASE WHEN json_type(try_cast(msg_key AS JSON)) = 'OBJECT' THEN msg_key::JSON END AS key_body
FROM bus_messages
