SELECT transaction_date::DATE AS payment_day, sum(amount)::DECIMAL(18, 2) AS revenue
FROM shop_payments
WHERE status = 'completed'
GROUP BY ALL
