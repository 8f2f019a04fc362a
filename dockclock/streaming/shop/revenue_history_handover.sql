-- uses: revenue_backfill, revenue_snapshot_writer
SELECT customer_id, snapshot_ts, kafka_partition, kafka_offset, total_revenue
FROM (FROM revenue_backfill UNION ALL BY NAME FROM revenue_snapshot_writer)
