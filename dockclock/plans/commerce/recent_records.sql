WITH listed AS (
  SELECT 'orders' AS list_name, order_id AS record_id, order_date AS record_ts,
    name AS customer_name, total_amount AS amount, status
  FROM shop_orders JOIN shop_customers USING (customer_id)
  UNION ALL BY NAME
  SELECT 'payments' AS list_name, payment_id AS record_id, transaction_date AS record_ts,
    amount, status, payment_method, card_type || ' ****' || last_4_digits AS card
  FROM shop_payments
  UNION ALL BY NAME
  SELECT unnest(['newest_customers', 'oldest_customers']) AS list_name,
    customer_id AS record_id, created_at AS record_ts, name AS customer_name
  FROM shop_customers
  WHERE created_at IS NOT NULL
)
SELECT list_name, (row_number() OVER in_list)::INT AS row_no, * EXCLUDE (list_name)
FROM listed
WINDOW in_list AS (
  PARTITION BY list_name
  ORDER BY epoch_us(record_ts) * if(list_name = 'oldest_customers', 1, -1), record_id
)
QUALIFY row_no <= if(list_name LIKE '%customers', 5, 20)
