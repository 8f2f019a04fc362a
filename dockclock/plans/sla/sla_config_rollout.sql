-- uses: sla_breach_summary, summary_after_rollout
SELECT stage, order_type, sla_status,
  coalesce(b.order_count, 0) AS count_before, coalesce(a.order_count, 0) AS count_after
FROM sla_breach_summary b
FULL JOIN summary_after_rollout a USING (stage, order_type, sla_status)
