-- uses: order_sla_record
SELECT time_bucket(INTERVAL 5 MINUTE, order_created_ts) AS bucket, order_type, pick_sla_status,
  count(*) AS order_count
FROM order_sla_record
GROUP BY ALL
