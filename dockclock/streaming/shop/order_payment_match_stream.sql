-- uses: order_messages, payment_messages
SELECT DISTINCT order_id, order_date, payment_id, transaction_date,
  date_sub('hour', order_date::TIMESTAMP, transaction_date::TIMESTAMP) AS delay_hours
FROM order_messages
JOIN payment_messages p USING (order_id)
WHERE p.status = 'completed'
