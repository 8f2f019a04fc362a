-- uses: sla_evaluation
SELECT *, (epoch(end_ts) - epoch(start_ts))::BIGINT AS seconds
FROM (
  SELECT *, 'pick' AS span, pick_start_ts AS start_ts, pick_complete_ts AS end_ts,
    pick_sla_minutes::BIGINT AS target
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'stage_started', pick_complete_ts, stage_start_ts, stage_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'stage_complete', stage_start_ts, stage_complete_ts, stage_complete_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'ship', stage_complete_ts, ship_ts, ship_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'packed', stage_complete_ts, stage_complete_ts, pack_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'pack_ship', stage_complete_ts, ship_ts, pack_sla_minutes + ship_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'staged', order_created_ts, stage_complete_ts, stage_sla_minutes
  FROM sla_evaluation
  UNION ALL
  SELECT *, 'shipped', order_created_ts, ship_ts, ship_sla_minutes
  FROM sla_evaluation
)
