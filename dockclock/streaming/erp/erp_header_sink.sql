-- uses: accepted_erp_messages
SELECT * EXCLUDE (bus_position)
FROM (
  SELECT key_numbers['BRNCH'] AS brnch, key_numbers['ORDER'] AS order_no,
    wholes['CUSNO'] AS cusno, try_cast(wholes['OTYPE'] AS INT) AS otype,
    try_cast(wholes['RSTAT'] AS INT) AS rstat, try_cast(wholes['FDATE'] AS INT) AS fdate,
    texts['DLVRCD'] AS dlvrcd, numbers['TORVAL']::DOUBLE AS torval, texts['DLVR1'] AS dlvr1,
    texts['ORDCLS'] AS ordcls, kafka_topic, kafka_partition, kafka_offset, received_at, bus_position
  FROM accepted_erp_messages
  WHERE kafka_topic = 'oeordh'
  UNION ALL BY NAME
  FROM raw_oeordh
)
QUALIFY row_number() OVER (PARTITION BY brnch, order_no ORDER BY bus_position DESC NULLS LAST) = 1
