-- uses: erp_lookup_sinks
SELECT branch, ship_meth AS dlvrcd, rte_type AS route_type
FROM erp_lookup_sinks
WHERE kafka_topic = 'dl_rte'
