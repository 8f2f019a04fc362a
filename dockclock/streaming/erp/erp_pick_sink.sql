-- uses: accepted_erp_messages
SELECT * EXCLUDE (bus_position)
FROM (
  SELECT key_numbers['OBR'] AS obr, key_numbers['ONO'] AS ono,
    key_numbers['OCO'] AS oco, key_numbers['OWHSE'] AS owhse,
    key_body ->> 'PICKER' AS picker, wholes['WAVEID'] AS waveid, wholes['PARENTORD'] AS parentord,
    kafka_topic, kafka_partition, kafka_offset, received_at, bus_position
  FROM accepted_erp_messages
  WHERE kafka_topic = 'wmopckh'
  UNION ALL BY NAME
  FROM raw_wmopckh
)
QUALIFY 1 = row_number() OVER (
  PARTITION BY obr, ono, oco, owhse, picker ORDER BY bus_position DESC NULLS LAST
)
