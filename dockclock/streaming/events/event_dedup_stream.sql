-- uses: timed_events
SELECT *
FROM (SELECT DISTINCT olbran, olord, oltran, event_ts FROM timed_events)
WHERE COLUMNS(*) IS NOT NULL
