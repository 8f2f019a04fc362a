-- uses: metric_ingest
SELECT metric, minute_start, count(*) AS region_count, avg(metric_value) AS avg_value
FROM (
  SELECT *, date_trunc('minute', metric_ts) AS minute_start
  FROM metric_ingest
  WHERE NOT ends_with(metric, '_total') AND region IS NOT NULL AND metric_value IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY metric, region, minute_start ORDER BY metric_ts DESC, metric_value DESC
  )
)
GROUP BY ALL
