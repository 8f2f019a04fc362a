-- uses: order_sla_record
SELECT order_type, current_status,
  (row_number() OVER newest_first)::INT AS row_no,
  branch_id, order_id, order_created_ts, COLUMNS('_sla_status$'), COLUMNS('_minutes$')
FROM order_sla_record
WHERE order_created_ts >= '2025-12-22 18:00:00+00' AND order_created_ts < '2025-12-23 00:00:00+00'
WINDOW newest_first AS (
  PARTITION BY order_type, current_status ORDER BY order_created_ts DESC, branch_id, order_id
)
QUALIFY row_no <= 500
