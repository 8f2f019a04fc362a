-- uses: revenue_snapshot_writer
SELECT *,
  '{"customerId":' || to_json(customer_id) || ',"totalRevenue":' || total_revenue || '}'
    AS published
FROM (
  SELECT customer_id, arg_max(total_revenue, (kafka_offset, kafka_partition)) AS total_revenue,
    count(*) AS message_count
  FROM revenue_snapshot_writer
  GROUP BY ALL
)
