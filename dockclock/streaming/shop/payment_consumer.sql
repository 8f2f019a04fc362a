-- uses: payment_messages
SELECT payment_id, transaction_date, order_id, customer_id, amount, payment_method,
  first(status) OVER (versions ORDER BY bus_position DESC NULLS LAST) AS status,
  card_type, last_4_digits
FROM (FROM shop_payments UNION ALL BY NAME FROM payment_messages)
WINDOW versions AS (PARTITION BY payment_id, transaction_date)
QUALIFY row_number() OVER (versions ORDER BY bus_position NULLS FIRST) = 1
