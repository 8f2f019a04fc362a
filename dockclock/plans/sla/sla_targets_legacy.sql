-- uses: order_lifecycle_legacy as order_lifecycle, lifecycle_targets
SELECT * EXCLUDE (has_backorder, stage_complete_sla_minutes) FROM lifecycle_targets
