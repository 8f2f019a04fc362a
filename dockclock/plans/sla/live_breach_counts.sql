-- uses: live_stages
SELECT order_type,
  count(DISTINCT (branch_id, order_id)) FILTER (age > target * 60) AS delayed_orders,
  count(DISTINCT (branch_id, order_id)) FILTER (age BETWEEN target * 48 AND target * 60)
    AS slow_orders
FROM live_stages
GROUP BY ALL
