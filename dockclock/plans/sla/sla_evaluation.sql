-- uses: lifecycle_targets
SELECT * EXCLUDE (has_backorder)
FROM lifecycle_targets
WHERE order_created_ts IS NOT NULL AND NOT has_backorder
