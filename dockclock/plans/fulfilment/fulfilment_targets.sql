-- uses: fulfilment_candidates
SELECT c.* EXCLUDE (fdate, kafka_offset, received_at)
FROM fulfilment_candidates c
SEMI JOIN raw_wmopckh ON oco = 1 AND ono = order_number AND obr = location AND owhse = location
