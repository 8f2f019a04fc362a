-- uses: order_spans
SELECT branch_id, order_id, stage, start_ts AS entered_date, end_ts AS detected_date,
  seconds AS duration_seconds, target::INT AS sla_target_minutes,
  seconds <= target * 60 AS sla_met, seconds > target * 60 AS breach
FROM order_spans
JOIN (
  VALUES ('pick', 'Picking'), ('stage_complete', 'Staging'), ('packed', 'Packing'),
    ('ship', 'Shipping')
) s (span, stage) USING (span)
WHERE seconds IS NOT NULL
