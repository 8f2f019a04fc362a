-- uses: stage_history
SELECT stage,
  row_number() OVER (
    PARTITION BY stage
    ORDER BY row_type DESC, order_type, sla_status, time_remaining, branch_id, order_id
  ) AS row_no,
  row_type, order_type, sla_status, order_count, branch_id, order_id, time_remaining
FROM (
  SELECT stage, order_type, sla_status, 'SUMMARY' AS row_type, count(*) AS order_count
  FROM stage_history
  GROUP BY ALL
  UNION ALL BY NAME
  SELECT *, 'DETAIL' AS row_type FROM stage_history
)
