WITH spend AS (
  SELECT customer_id, name, email, count(order_id) AS order_count,
    sum(total_amount)::DECIMAL(18, 2) AS total_spent,
    row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, customer_id) AS place
  FROM shop_customers
  LEFT JOIN shop_orders USING (customer_id)
  GROUP BY customer_id, name, email
)
SELECT * EXCLUDE (place), CASE WHEN place <= 10 AND order_count > 0 THEN place::INT END AS top_place
FROM spend
