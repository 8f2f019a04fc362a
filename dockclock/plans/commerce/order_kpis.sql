SELECT count(*) AS total_orders,
  count(*) FILTER (status LIKE 'p%ing') AS matching_orders,
  (round(10000 * count(*) FILTER (status = 'completed') / nullif(count(*), 0)) / 100)::DECIMAL(5, 2)
    AS completion_pct,
  (
    SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2)
    FROM shop_payments p
    WHERE p.status = 'completed'
      AND transaction_date BETWEEN '2025-06-23 00:00:00+00' AND '2025-12-23 00:00:00+00'
  ) AS completed_revenue
FROM shop_orders
WHERE order_date BETWEEN '2025-06-23 00:00:00+00' AND '2025-12-23 00:00:00+00'
