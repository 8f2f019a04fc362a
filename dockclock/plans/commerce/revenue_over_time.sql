-- uses: revenue_backfill
WITH instants AS (
  SELECT order_date, any_value(snapshots) AS snapshots, count(*) AS placed,
    sum(total_amount) FILTER (status = 'completed') AS completed
  FROM shop_orders
  JOIN (
    SELECT snapshot_ts AS order_date, sum(total_revenue) AS snapshots
    FROM revenue_backfill
    GROUP BY 1
  ) USING (order_date)
  GROUP BY 1
)
SELECT grain, period_start, sum(snapshots) AS snapshot_revenue, sum(placed)::BIGINT AS order_count,
  coalesce(sum(completed), 0)::DECIMAL(18, 2) AS completed_revenue
FROM (
  SELECT 'instant' AS grain, order_date AS period_start, * FROM instants
  UNION ALL
  SELECT 'day', date_trunc('day', order_date), * FROM instants
)
GROUP BY ALL
