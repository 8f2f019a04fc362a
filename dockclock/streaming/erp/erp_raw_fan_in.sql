-- uses: erp_message_fields, erp_dead_letters
WITH declared_values AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, map(list(field_name), list(content)) AS v
  FROM erp_message_fields
  WHERE side = 'value' AND fits
  GROUP BY ALL
)
SELECT kafka_topic, kafka_partition, kafka_offset, received_at, 'kafka' AS ingest_source,
  v['BRNCH']::INT AS brnch, v['ORDER']::BIGINT AS order_no, v['CUSNO']::DOUBLE AS cusno,
  v['OTYPE']::DOUBLE AS otype, v['RSTAT']::DOUBLE AS rstat, v['FDATE']::DOUBLE AS fdate,
  v['DLVRCD'] AS dlvrcd, v['TORVAL']::DOUBLE AS torval, v['DLVR1'] AS dlvr1, v['ORDCLS'] AS ordcls,
  v['LBRNCH']::DOUBLE AS lbrnch, v['LORDER']::DOUBLE AS lorder, v['LLINE']::DOUBLE AS lline,
  v['IEXCH'] AS iexch, v['BOQTY']::DOUBLE AS boqty, v['REQTY']::DOUBLE AS reqty,
  v['RPART'] AS rpart, v['OBR']::DOUBLE AS obr, v['ONO']::DOUBLE AS ono, v['OCO']::DOUBLE AS oco,
  v['OWHSE']::DOUBLE AS owhse, v['PICKER'] AS picker, v['WAVEID']::DOUBLE AS waveid,
  v['PARENTORD']::DOUBLE AS parentord, v['RTEID']::DOUBLE AS rteid, v['BRANCH']::DOUBLE AS branch,
  v['SHIP_METH'] AS ship_meth, v['RTE_TYPE'] AS rte_type, v['DESCR'] AS descr,
  v['SERVICE'] AS service, v['CARRIER'] AS carrier
FROM bus_messages
LEFT JOIN declared_values USING (kafka_topic, kafka_partition, kafka_offset)
ANTI JOIN (FROM erp_dead_letters WHERE reason != 'key')
  USING (kafka_topic, kafka_partition, kafka_offset)
WHERE kafka_topic IN ('oeordh', 'oeordl', 'wmopckh', 'dl_rte', 'ship_code')
