-- uses: order_spans, report_clock
SELECT *, span AS stage,
  epoch(coalesce(end_ts, clock)) - epoch(start_ts) AS elapsed,
  CASE
    WHEN elapsed >= target * 60 THEN 'Delayed'
    WHEN elapsed * 5 >= target * 60 * 4 THEN 'Moving Slow'
  END AS state
FROM (SELECT *, (FROM report_clock) AS clock FROM order_spans)
WHERE span IN ('pick', 'stage_started', 'stage_complete', 'ship')
