-- uses: stage_history
SELECT stage, order_type, sla_status, count(*) AS order_count
FROM stage_history
GROUP BY ALL
