-- uses: order_spans, report_clock
SELECT branch_id, order_id, order_type, target, stage,
  CASE WHEN end_ts IS NULL THEN epoch((FROM report_clock)) - epoch(start_ts) END AS age
FROM order_spans
JOIN (VALUES ('pick', 'Pick'), ('stage_complete', 'Stage'), ('pack_ship', 'Ship')) s (span, stage)
  USING (span)
