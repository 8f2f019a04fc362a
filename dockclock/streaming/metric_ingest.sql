-- uses: message_members
WITH samples AS (
  SELECT *,
    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS spelling,
    CASE WHEN regexp_full_match(body ->> 'value', spelling) THEN (body ->> 'value')::DOUBLE END
      AS metric_value,
    CASE WHEN regexp_full_match(body ->> 'timestamp', spelling)
      THEN try_cast(body ->> 'timestamp' AS DECIMAL(23, 9))
    END AS unix_count
  FROM message_members
  WHERE kafka_topic = 'metrics' AND body IS NOT NULL
)
SELECT DISTINCT
  coalesce(
    epoch_ms(round(unix_count * if(unix_count < 100000000000, 1000, 1))::BIGINT)::TIMESTAMPTZ,
    date_trunc('millisecond', try_cast(texts['timestamp'] AS TIMESTAMPTZ) + to_microseconds(500)),
    received_at
  ) AS metric_ts,
  texts['metric'] AS metric, texts['region'] AS region, metric_value
FROM samples
WHERE metric_value IS NOT NULL OR (body ->> 'value') IS NULL
