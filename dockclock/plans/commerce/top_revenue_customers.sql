-- uses: revenue_backfill
SELECT (row_number() OVER (ORDER BY max(total_revenue) DESC, customer_id))::INT AS row_no,
  customer_id, max(total_revenue) AS max_revenue, min(total_revenue) AS min_revenue,
  count(*) AS record_count, min(snapshot_ts) AS first_order, max(snapshot_ts) AS last_order
FROM revenue_backfill
WHERE snapshot_ts BETWEEN '2025-06-23 00:00:00+00' AND '2025-12-23 00:00:00+00'
GROUP BY customer_id
QUALIFY row_no <= 50
