-- uses: sla_breach_realtime, sla_breach_history, sla_evaluation
SELECT branch_id, order_id, breach_scope, order_type, order_created_ts, COLUMNS('_breach_state$')
FROM (
  SELECT 'REALTIME' AS breach_scope, * FROM sla_breach_realtime
  UNION ALL
  SELECT 'HISTORICAL', * FROM sla_breach_history
)
JOIN sla_evaluation USING (branch_id, order_id, order_type)
WHERE concat(*COLUMNS('_breach_state$')) != ''
