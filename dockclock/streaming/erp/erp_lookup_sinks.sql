-- uses: accepted_erp_messages
SELECT * EXCLUDE (kafka_offset, kafka_partition), kafka_offset
FROM (
  SELECT kafka_topic, key_numbers['RTEID']::VARCHAR AS lookup_key,
    wholes['BRANCH'] AS branch, texts['SHIP_METH'] AS ship_meth, texts['RTE_TYPE'] AS rte_type,
    texts['DESCR'] AS descr, kafka_offset, kafka_partition
  FROM accepted_erp_messages
  WHERE kafka_topic = 'dl_rte'
  UNION ALL BY NAME
  SELECT kafka_topic, key_body ->> 'SHIP_METH' AS lookup_key, texts['SHIP_METH'] AS ship_meth,
    texts['SERVICE'] AS service, texts['CARRIER'] AS carrier, kafka_offset, kafka_partition
  FROM accepted_erp_messages
  WHERE kafka_topic = 'ship_code'
)
QUALIFY 1 = row_number() OVER (
  PARTITION BY kafka_topic, lookup_key ORDER BY kafka_offset DESC, kafka_partition DESC
)
