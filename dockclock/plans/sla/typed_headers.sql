SELECT h.*, brnch AS branch_id, order_no AS order_id, route_type,
  otype = 3 AND rstat NOT IN (0, 9) AS is_live,
  CASE
    WHEN cusno > 0 AND cusno % 10000000000 = 64356 THEN 'KeyAccount'
    WHEN route_type IS NULL THEN 'Ecommerce'
    ELSE coalesce(named.type_name, 'Regular')
  END AS base_order_type
FROM raw_oeordh h
LEFT JOIN ship_meth r ON r.branch = h.brnch AND r.dlvrcd = h.dlvrcd
LEFT JOIN (
  VALUES ('C', 'StoreFulfillment'), ('H', 'HotShot'), ('T', 'Transfer'), ('R', 'Route')
) named (letter, type_name) ON named.letter = r.route_type
