-- uses: sla_breach_5min_refresh
SELECT stage, order_type, sla_status, sum(order_count)::BIGINT AS order_count
FROM sla_breach_5min_refresh
GROUP BY ALL
