-- uses: message_members
WITH accepted AS (
  SELECT bus_position, texts['customerId'] AS customer_id, texts['name'] AS name,
    texts['email'] AS email, texts['phone'] AS phone,
    try_cast(texts['createdAt'] AS TIMESTAMPTZ) AS created_at,
    [
      CASE WHEN json_type(body, '$.address.' || part) = 'VARCHAR'
        THEN body ->> ('$.address.' || part)
      END
      FOR part IN ['street', 'city', 'state', 'zipCode', 'country']
    ] AS parts,
    parts[1] AS street, parts[2] AS city, parts[3] AS state, parts[4] AS zip_code,
    parts[5] AS country
  FROM message_members
  WHERE kafka_topic = 'customers' AND json_type(body, 'address') = 'OBJECT'
    AND customer_id NOTNULL AND name NOTNULL AND email NOTNULL AND created_at NOTNULL
)
SELECT customer_id, first(name) OVER newest AS name, first(email) OVER newest AS email,
  phone, street, city, state, zip_code, country, created_at
FROM (FROM shop_customers UNION ALL BY NAME FROM accepted)
WINDOW newest AS (PARTITION BY customer_id ORDER BY bus_position DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY bus_position NULLS FIRST) = 1
