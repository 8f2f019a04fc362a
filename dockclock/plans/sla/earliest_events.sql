-- uses: timed_events
SELECT olbran AS branch_id, olord AS order_id,
  min(event_ts) AS any_event_ts,
  min(event_ts) FILTER (oltran IN ('CRT', 'Q2O')) AS creation_ts,
  min(event_ts) FILTER (oltran = 'RLS') AS pick_start_ts,
  min(event_ts) FILTER (oltran = 'PCK') AS pick_complete_ts,
  min(event_ts) FILTER (oltran = 'OSC') AS stage_start_ts,
  min(event_ts) FILTER (oltran = 'SPK') AS stage_complete_ts,
  min(event_ts) FILTER (oltran IN ('SVC', 'SHV')) AS ship_ts
FROM timed_events
WHERE olbran IS NOT NULL AND olord IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
