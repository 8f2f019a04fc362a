-- uses: sla_evaluation
SELECT branch_id, order_id, order_type, order_created_ts AS order_time,
  order_time + to_minutes(pick_sla_minutes) AS pick_deadline,
  order_time + to_minutes(stage_sla_minutes) AS stage_deadline,
  order_time + to_minutes(pack_sla_minutes) AS pack_deadline,
  order_time + to_minutes(ship_sla_minutes) AS ship_deadline
FROM sla_evaluation
