SELECT calendar_day, coalesce(o.n, 0) AS order_count, coalesce(p.n, 0) AS payment_count
FROM (SELECT order_date::DATE AS calendar_day, count(*) AS n FROM shop_orders GROUP BY ALL) o
FULL JOIN (
  SELECT transaction_date::DATE AS calendar_day, count(*) AS n FROM shop_payments GROUP BY ALL
) p USING (calendar_day)
