-- uses: customer_consumer as shop_customers, order_consumer as shop_orders
-- uses: payment_consumer as shop_payments, next_day_period as report_period
-- uses: country_ranking
FROM country_ranking
