-- uses: judged_stages
SELECT branch_id, order_id, order_type,
  max(state) FILTER (end_ts NOTNULL AND stage = 'pick') AS pick_breach_state,
  max(state) FILTER (end_ts NOTNULL AND stage = 'stage_started') AS stage_started_breach_state,
  max(state) FILTER (end_ts NOTNULL AND stage = 'stage_complete') AS stage_complete_breach_state,
  max(state) FILTER (end_ts NOTNULL AND stage = 'ship') AS ship_breach_state
FROM judged_stages
WHERE ship_ts IS NOT NULL
GROUP BY ALL
