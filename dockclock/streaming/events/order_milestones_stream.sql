-- uses: earliest_events
SELECT branch_id, order_id, coalesce(creation_ts, any_event_ts) AS order_created_ts,
  pick_start_ts, pick_complete_ts, stage_start_ts, stage_complete_ts, ship_ts
FROM earliest_events
