-- uses: stage_history
SELECT stage, sla_status, (row_number() OVER newest_first)::INT AS row_no,
  branch_id, order_id, order_type, time_remaining, duration_seconds, entered_date
FROM stage_history
WHERE entered_date BETWEEN '2025-12-22 18:00:00+00' AND '2025-12-23 00:00:00+00'
WINDOW newest_first AS (
  PARTITION BY stage, sla_status ORDER BY entered_date DESC, branch_id, order_id
)
QUALIFY row_no <= 500
