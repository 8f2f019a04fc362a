-- uses: report_per_feed_route, accepted_erp_messages
WITH landed AS (
  FROM accepted_erp_messages
  WHERE kafka_topic = 'ship_code'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY key_body ->> 'SHIP_METH' ORDER BY kafka_offset DESC, kafka_partition DESC
  )
), carriers AS (
  SELECT trim(texts['SHIP_METH'], ' ') AS code,
    nullif(trim(texts['CARRIER'], ' '), '') AS carrier,
    nullif(trim(texts['SERVICE'], ' '), '') AS service
  FROM landed
  QUALIFY 1 = row_number() OVER (PARTITION BY code ORDER BY kafka_offset DESC, kafka_partition DESC)
)
SELECT location, order_number, max(COLUMNS(* EXCLUDE (location, order_number, code)))
FROM report_per_feed_route
LEFT JOIN carriers USING (code)
GROUP BY location, order_number
