-- uses: typed_headers
SELECT branch_id AS location, order_id AS order_number, order_type, has_backorder,
  pick_sla, pick_sla AS stage_sla, pick_sla AS stage_cmp_sla, pack_sla, ship_sla,
  fdate, kafka_offset, received_at
FROM typed_headers
JOIN (
  SELECT lbrnch AS branch_id, lorder AS order_id, bool_or(boqty > 0) IS TRUE AS has_backorder
  FROM raw_oeordl
  WHERE rstat NOT IN (0, 9) AND iexch NOT IN ('D', 'J')
  GROUP BY ALL
) USING (branch_id, order_id)
JOIN (
  VALUES
    ('KeyAccount', 'KeyAccount', 60, 20, 120),
    ('StoreFulfillment', 'Store Fulfillment', 15, 10, 0),
    ('HotShot', 'HotShot', 20, 10, 10),
    ('Transfer', 'Transfer', 30, 10, 10),
    ('Route', 'Route', 30, 10, 10),
    ('Ecommerce', 'Ecommerce', 120, 40, 240),
    ('Regular', 'Regular Order', 120, 40, 240)
) t (base_order_type, order_type, pick_sla, pack_sla, ship_sla) USING (base_order_type)
WHERE is_live
