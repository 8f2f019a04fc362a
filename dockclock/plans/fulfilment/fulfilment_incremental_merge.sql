-- uses: fulfilment_model, fulfilment_model_after_landing
SELECT *
FROM (
  SELECT *, TIMESTAMPTZ '2025-12-23 00:00:00+00' AS last_updated FROM fulfilment_model
  UNION ALL
  SELECT *, TIMESTAMPTZ '2025-12-24 00:00:00+00'
  FROM fulfilment_model_after_landing
  WHERE order_dt > '2025-12-23 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY location, order_number ORDER BY last_updated DESC) = 1
