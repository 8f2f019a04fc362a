-- uses: judged_stages
SELECT clock_ts, stage, order_type, count(*) AS open_orders,
  count(*) FILTER (age >= target * 48 AND age < target * 60) AS slow_orders,
  count(*) FILTER (age >= target * 60) AS delayed_orders,
  min(start_ts) AS oldest_start_ts
FROM (
  SELECT clock_ts, stage, order_type, start_ts, target, epoch(clock_ts) - epoch(start_ts) AS age
  FROM generate_series(TIMESTAMPTZ '2025-11-23', TIMESTAMPTZ '2025-12-23', INTERVAL 5 MINUTE)
    AS refreshes (clock_ts)
  JOIN judged_stages ON start_ts <= clock_ts AND coalesce(end_ts, 'infinity') > clock_ts
)
GROUP BY ALL
