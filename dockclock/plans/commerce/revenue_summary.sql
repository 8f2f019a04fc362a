-- uses: revenue_backfill
SELECT count(DISTINCT customer_id) AS unique_customers, count(*) AS total_records,
  min(snapshot_ts) AS earliest_revenue, max(snapshot_ts) AS latest_revenue,
  max(total_revenue) AS max_revenue, sum(total_revenue) AS total_revenue_sum
FROM revenue_backfill
