-- uses: order_sla_record
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY filter_value) AS row_no
FROM (
  SELECT 'order_status' AS filter_name, status AS filter_value FROM shop_orders
  UNION SELECT 'payment_status', status FROM shop_payments
  UNION SELECT 'customer', customer_id FROM shop_orders
  UNION SELECT 'order_type', order_type FROM order_sla_record
  UNION SELECT 'current_status', current_status FROM order_sla_record
)
