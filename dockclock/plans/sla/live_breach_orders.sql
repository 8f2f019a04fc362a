-- uses: live_stages
WITH at_risk AS (
  SELECT branch_id, order_id, stage, order_type,
    if(age > target * 60, 'Delayed', 'Moving Slow') AS breach_status,
    round(age / 60)::BIGINT AS elapsed_minutes,
    target AS sla_minutes,
    target - elapsed_minutes AS time_remaining,
    (round(1000 * elapsed_minutes / nullif(target, 0)) / 10)::DECIMAL(18, 1) AS sla_used_pct
  FROM live_stages
  WHERE elapsed_minutes * 5 >= target * 4
)
SELECT *,
  row_number() OVER (
    ORDER BY breach_status, sla_used_pct DESC NULLS LAST, branch_id, order_id, stage
  ) AS row_no
FROM at_risk
