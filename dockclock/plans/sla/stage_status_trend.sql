-- uses: stage_history
SELECT stage, time_bucket(INTERVAL 5 MINUTE, entered_date) AS bucket, sla_status,
  count(*) AS order_count
FROM stage_history
WHERE bucket >= '2025-11-23 00:00:00+00' AND bucket < '2025-12-23 00:00:00+00'
GROUP BY ALL
