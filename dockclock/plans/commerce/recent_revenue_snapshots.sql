-- uses: revenue_backfill
SELECT (row_number() OVER (ORDER BY snapshot_ts DESC, customer_id))::INT AS row_no, *
FROM revenue_backfill
QUALIFY row_no <= 100
