-- uses: message_members
WITH decoded AS (
  SELECT bus_position, texts['paymentId'] AS payment_id,
    try_cast(texts['transactionDate'] AS TIMESTAMPTZ) AS transaction_date,
    texts['orderId'] AS order_id, texts['customerId'] AS customer_id,
    try_cast(numbers['amount'] AS DECIMAL(10, 2)) AS amount,
    texts['paymentMethod'] AS payment_method, texts['status'] AS status,
    json_extract(body, 'cardDetails') AS card
  FROM message_members
  WHERE kafka_topic = 'payments' AND json_type(body, 'cardDetails') = 'OBJECT'
)
SELECT * EXCLUDE (card),
  CASE WHEN json_type(card, 'cardType') = 'VARCHAR' THEN card ->> 'cardType' END AS card_type,
  CASE WHEN json_type(card, 'last4Digits') = 'VARCHAR' THEN card ->> 'last4Digits' END
    AS last_4_digits
FROM decoded
WHERE COLUMNS(*) IS NOT NULL
