-- uses: sla_breach_5min_refresh
SELECT stage, bucket, sla_status, sum(order_count)::BIGINT AS order_count
FROM sla_breach_5min_refresh
WHERE regexp_matches(order_type, 'Hot|Store|Route|commerce')
  AND bucket BETWEEN '2025-11-23 00:00:00+00' AND '2025-12-23 00:00:00+00'
GROUP BY ALL
