-- uses: order_sla_record
SELECT order_type, current_status, count(*) AS order_count,
  count(*) FILTER (pick_sla_status = 'Delayed') AS pick_delayed,
  count(*) FILTER (stage_sla_status = 'Delayed') AS stage_delayed,
  count(*) FILTER (ship_sla_status = 'Delayed') AS ship_delayed
FROM order_sla_record
GROUP BY ALL
