-- uses: erp_event_sink
WITH replayed AS (SELECT olbran, olord FROM erp_event_sink WHERE oltran IN ('CRT', 'Q2O'))
SELECT olbran, olord, olodat, oltran, oltdat, olttim, received_at, false AS reloaded
FROM raw_otslog ANTI JOIN replayed USING (olbran, olord)
UNION ALL
SELECT olbran, olord, olodat, oltran, oltdat, olttim, received_at, true
FROM erp_event_sink SEMI JOIN replayed USING (olbran, olord)
