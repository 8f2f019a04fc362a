SELECT order_id, order_total,
  coalesce(itemised, 0)::DECIMAL(31, 2) AS items_total,
  coalesce(paid, 0)::DECIMAL(18, 2) AS paid_total,
  CASE
    WHEN order_total IS NULL THEN 'no_order'
    WHEN paid IS NULL THEN 'unpaid'
    WHEN paid < order_total THEN 'underpaid'
    WHEN paid > order_total THEN 'overpaid'
    ELSE 'paid'
  END AS finding,
  (items_total = order_total) IS TRUE AS items_match
FROM (SELECT order_id, arg_max(total_amount, order_date) AS order_total FROM shop_orders GROUP BY 1)
FULL JOIN (
  SELECT order_id, sum(price::DECIMAL(21, 2) * quantity) AS itemised
  FROM shop_order_items
  GROUP BY 1
) USING (order_id)
FULL JOIN (
  SELECT order_id, sum(amount) FILTER (status = 'completed') AS paid FROM shop_payments GROUP BY 1
) USING (order_id)
