-- uses: stage_history
SELECT filter_name, filter_value, count(*) AS row_count
FROM stage_history UNPIVOT (filter_value FOR filter_name IN (stage, sla_status, order_type))
GROUP BY ALL
