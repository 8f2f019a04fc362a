-- uses: judged_stages
SELECT branch_id, order_id, stage, sla_status, order_type, due_ts, end_ts AS resolved_ts
FROM (
  SELECT *, 'Moving Slow' AS sla_status, start_ts + to_seconds(target * 48) AS due_ts
  FROM judged_stages
  UNION ALL
  SELECT *, 'Delayed', start_ts + to_minutes(target) FROM judged_stages
)
WHERE due_ts <= clock AND (end_ts < due_ts) IS NOT TRUE
