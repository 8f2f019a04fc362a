-- uses: sla_breach_history, sla_evaluation
WITH shipped AS (
  SELECT branch_id, ship_ts::DATE AS ship_day, order_type, torval,
    (epoch(ship_ts) - epoch(order_created_ts)) / 60 AS cycle_minutes,
    coalesce(least(*COLUMNS('_breach_state$')), 'on time') AS worst
  FROM sla_breach_history
  JOIN sla_evaluation USING (branch_id, order_id, order_type)
  JOIN raw_oeordh ON brnch = branch_id AND order_no = order_id
)
SELECT branch_id, ship_day, order_type,
  count(*) AS shipped_orders,
  count(*) FILTER (worst = 'Delayed') AS delayed_orders,
  count(*) FILTER (worst = 'Moving Slow') AS slow_orders,
  (round(10000 * count(*) FILTER (worst != 'Delayed') / count(*)) / 100)::DECIMAL(5, 2)
    AS on_time_pct,
  avg(cycle_minutes) AS avg_cycle_minutes,
  coalesce(sum(torval) FILTER (worst = 'Delayed'), 0) AS delayed_value
FROM shipped
GROUP BY ALL
