-- uses: timed_events
SELECT olbran, olord, oltran, oltdat, olttim, event_ts
FROM timed_events
