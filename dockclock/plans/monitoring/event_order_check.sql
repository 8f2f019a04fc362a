-- uses: timed_events
WITH reached AS (
  SELECT olbran, olord, step, milestone, min(event_ts) AS milestone_ts
  FROM timed_events
  JOIN (
    VALUES ('CRT', 1, 'created'), ('Q2O', 1, 'created'), ('RLS', 2, 'pick_start'),
      ('PCK', 3, 'pick_complete'), ('OSC', 4, 'stage_start'), ('SPK', 5, 'stage_complete'),
      ('SVC', 6, 'ship'), ('SHV', 6, 'ship')
  ) m (oltran, step, milestone) USING (oltran)
  WHERE olbran IS NOT NULL AND olord IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY ALL
)
SELECT olbran, olord, milestone, milestone_ts,
  lag(milestone) OVER steps AS previous_milestone,
  lag(milestone_ts) OVER steps AS previous_ts,
  (epoch(previous_ts) - epoch(milestone_ts))::BIGINT AS seconds_early
FROM reached
WINDOW steps AS (PARTITION BY olbran, olord ORDER BY step)
QUALIFY seconds_early > 0
