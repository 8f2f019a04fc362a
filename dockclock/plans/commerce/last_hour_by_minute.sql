-- uses: orders_and_revenue_by_minute
SELECT *
FROM orders_and_revenue_by_minute
WHERE minute_start >= '2025-12-22 23:00:00+00'
