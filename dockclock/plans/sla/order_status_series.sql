-- uses: order_sla_record
SELECT branch_id, order_id, order_type, order_created_ts, current_status,
  pick_sla_status, stage_sla_status, ship_sla_status
FROM order_sla_record
