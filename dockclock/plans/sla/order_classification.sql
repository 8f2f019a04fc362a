-- uses: typed_headers, order_backorders
SELECT branch_id, order_id, dlvrcd AS ship_method, route_type, base_order_type,
  b.has_backorder IS TRUE AS has_backorder, total_backorder_qty,
  if(b.has_backorder, 'BO', base_order_type) AS order_type
FROM typed_headers
LEFT JOIN order_backorders b USING (branch_id, order_id)
WHERE is_live
