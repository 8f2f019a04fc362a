-- uses: fulfilment_candidates
SELECT location, order_number, order_type, if(has_backorder, 'BO', 'Processing') AS status,
  c.received_at AS order_dt, pick_sla, stage_sla, pack_sla, ship_sla, c.kafka_offset
FROM fulfilment_candidates c
SEMI JOIN raw_wmopckh ON oco = 1 AND ono = order_number AND obr = location
