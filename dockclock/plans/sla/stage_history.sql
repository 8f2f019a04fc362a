-- uses: order_spans
SELECT branch_id, order_id, if(span = 'pick', 'picked', span) AS stage, order_type,
  end_ts AS entered_date, seconds AS duration_seconds, target::INT AS sla_target_minutes,
  seconds <= target * 60 AS sla_met,
  CASE
    WHEN seconds >= target * 60 THEN 'Delayed'
    WHEN seconds * 4 > target * 60 THEN 'Moving Slow'
    ELSE 'SLA Met'
  END AS sla_status,
  target - round(seconds / 60)::BIGINT AS time_remaining
FROM order_spans
WHERE span IN ('pick', 'staged', 'stage_complete', 'packed', 'shipped') AND seconds IS NOT NULL
