-- uses: sla_breach_reporting
SELECT replace(state_column, '_breach_state', '') AS stage,
  time_bucket(INTERVAL 5 MINUTE, order_created_ts) AS bucket,
  order_type, breach_scope, sla_status, count(*) AS order_count
FROM sla_breach_reporting
UNPIVOT (sla_status FOR state_column IN (COLUMNS('_breach_state$')))
GROUP BY ALL
