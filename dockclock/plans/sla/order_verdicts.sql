-- uses: order_classification, sla_breach_reporting
SELECT branch_id, order_id, route_type, order_type,
  EXISTS (
    FROM sla_breach_reporting r
    WHERE (r.branch_id, r.order_id) = (c.branch_id, c.order_id) AND 'Delayed' IN (
      pick_breach_state, stage_started_breach_state, stage_complete_breach_state, ship_breach_state
    )
  ) AS delayed
FROM order_classification c
