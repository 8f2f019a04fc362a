-- uses: accepted_erp_messages
SELECT * EXCLUDE (bus_position)
FROM (
  SELECT key_numbers['LBRNCH'] AS lbrnch, key_numbers['LORDER'] AS lorder,
    key_numbers['LLINE'] AS lline, try_cast(wholes['RSTAT'] AS INT) AS rstat,
    texts['IEXCH'] AS iexch, try_cast(wholes['BOQTY'] AS INT) AS boqty,
    try_cast(wholes['REQTY'] AS INT) AS reqty, texts['RPART'] AS rpart,
    kafka_topic, kafka_partition, kafka_offset, received_at, bus_position
  FROM accepted_erp_messages
  WHERE kafka_topic = 'oeordl'
  UNION ALL BY NAME
  FROM raw_oeordl
)
QUALIFY 1 = row_number() OVER (
  PARTITION BY lbrnch, lorder, lline ORDER BY bus_position DESC NULLS LAST
)
