-- uses: typed_headers, earliest_events
WITH typed AS (
  SELECT branch_id, order_id,
    if(h.base_order_type = 'Regular', 'Ecommerce', h.base_order_type) AS base_order_type,
    EXISTS (
      FROM raw_oeordl l
      WHERE lbrnch = branch_id AND lorder = order_id
        AND boqty > 0 AND l.rstat NOT IN (0, 9) AND iexch NOT IN ('D', 'J')
    ) AS has_backorder
  FROM typed_headers h
)
SELECT typed.*, if(has_backorder, 'BO', base_order_type) AS order_type,
  creation_ts AS order_created_ts,
  pick_start_ts, pick_complete_ts, stage_start_ts, stage_complete_ts, ship_ts
FROM typed
LEFT JOIN earliest_events USING (branch_id, order_id)
