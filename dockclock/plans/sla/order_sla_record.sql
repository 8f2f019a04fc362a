-- uses: order_spans
WITH rated AS (
  SELECT *, floor(seconds / 60)::BIGINT AS whole_minutes,
    CASE
      WHEN seconds >= target * 60 THEN 'Delayed'
      WHEN seconds >= target * 48 THEN 'Moving Slow'
      WHEN seconds IS NOT NULL THEN 'SLA Met'
    END AS rating
  FROM order_spans
)
SELECT branch_id, order_id, order_type, order_created_ts,
  CASE
    WHEN ship_ts NOTNULL THEN 'Ship'
    WHEN stage_complete_ts NOTNULL THEN 'StageC'
    WHEN stage_start_ts NOTNULL THEN 'StageS'
    WHEN pick_complete_ts NOTNULL THEN 'PickC'
    WHEN pick_start_ts NOTNULL THEN 'PickS'
    ELSE 'Created'
  END AS current_status,
  max(whole_minutes) FILTER (span = 'pick') AS pick_duration_minutes,
  max(whole_minutes) FILTER (span = 'stage_complete') AS stage_duration_minutes,
  max(whole_minutes) FILTER (span = 'pack_ship') AS pack_ship_duration_minutes,
  max(whole_minutes) FILTER (span = 'shipped') AS total_cycle_time_minutes,
  max(rating) FILTER (span = 'pick') AS pick_sla_status,
  max(rating) FILTER (span = 'stage_complete') AS stage_sla_status,
  max(rating) FILTER (span = 'pack_ship') AS ship_sla_status
FROM rated
GROUP BY ALL
