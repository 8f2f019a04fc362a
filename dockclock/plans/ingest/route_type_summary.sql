SELECT route_type, count(*) AS route_count, count(*) FILTER (orders = 0) AS unused_routes,
  sum(orders)::BIGINT AS live_orders
FROM (
  SELECT route_type, count(order_no) AS orders
  FROM ship_meth r
  LEFT JOIN raw_oeordh h
    ON h.brnch = r.branch AND h.dlvrcd = r.dlvrcd AND otype = 3 AND rstat NOT IN (0, 9)
  GROUP BY r.branch, r.dlvrcd, route_type
)
GROUP BY ALL
