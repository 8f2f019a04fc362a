-- uses: timed_events
SELECT olbran AS branch_id, olord AS order_id,
  row_number() OVER (PARTITION BY olbran, olord ORDER BY event_ts, oltran NULLS FIRST) AS event_no,
  event_ts, oltran AS event_code, count(*) AS deliveries
FROM timed_events
WHERE olbran IS NOT NULL AND olord IS NOT NULL AND event_ts IS NOT NULL
GROUP BY olbran, olord, event_ts, oltran
