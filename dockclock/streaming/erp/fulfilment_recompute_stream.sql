-- uses: erp_header_sink as raw_oeordh, erp_line_sink as raw_oeordl, erp_pick_sink as raw_wmopckh
-- uses: fulfilment_candidates, accepted_erp_messages
WITH touched AS (
  SELECT try_cast(key_body ->> branch_field AS BIGINT) AS location,
    try_cast(key_body ->> order_field AS BIGINT) AS order_number
  FROM accepted_erp_messages
  JOIN (
    VALUES ('oeordh', 'BRNCH', 'ORDER'), ('oeordl', 'LBRNCH', 'LORDER'), ('wmopckh', 'OWHSE', 'ONO')
  ) k (kafka_topic, branch_field, order_field) USING (kafka_topic)
)
SELECT location, order_number, order_type, if(has_backorder, 'BO', ' ') AS status,
  pick_sla, stage_sla, pack_sla, ship_sla
FROM fulfilment_candidates
SEMI JOIN touched USING (location, order_number)
SEMI JOIN raw_wmopckh ON owhse = location AND ono = order_number
