-- uses: order_classification, earliest_events
SELECT branch_id, order_id, order_type, has_backorder,
  coalesce(creation_ts, any_event_ts) AS order_created_ts,
  pick_start_ts, pick_complete_ts, stage_start_ts, stage_complete_ts, ship_ts
FROM order_classification
LEFT JOIN earliest_events USING (branch_id, order_id)
