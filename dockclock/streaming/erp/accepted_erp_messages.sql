-- uses: message_members, erp_dead_letters
SELECT *,
  map_from_entries([
    (name, try_cast(key_body ->> name AS BIGINT)) FOR name IN json_keys(key_body)
  ]) AS key_numbers
FROM message_members
ANTI JOIN erp_dead_letters USING (kafka_topic, kafka_partition, kafka_offset)
