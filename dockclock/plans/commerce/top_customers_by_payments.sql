SELECT (row_number() OVER (ORDER BY sum(amount) DESC, name))::INT AS row_no,
  name AS customer_name, sum(amount)::DECIMAL(18, 2) AS total_spent
FROM shop_payments
JOIN shop_customers USING (customer_id)
WHERE status = 'completed'
GROUP BY name
QUALIFY row_no <= 10
