SELECT place_kind,
  (
    row_number() OVER (PARTITION BY place_kind ORDER BY order_count DESC, place_name NULLS LAST)
  )::INT AS row_no,
  place_name, order_count
FROM (
  SELECT 'country' AS place_kind, country AS place_name, count(*) AS order_count
  FROM shop_customers JOIN shop_orders USING (customer_id)
  GROUP BY country
  UNION ALL
  SELECT 'city', city, count(order_id)
  FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
  GROUP BY city
)
QUALIFY row_no <= 10
