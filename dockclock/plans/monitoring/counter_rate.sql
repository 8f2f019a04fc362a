-- uses: metric_ingest
WITH readings AS (
  SELECT metric, region, date_trunc('minute', metric_ts) AS minute_start, metric_ts,
    max(metric_value) AS reading
  FROM metric_ingest
  WHERE ends_with(metric, '_total') AND region IS NOT NULL AND metric_value IS NOT NULL
  GROUP BY ALL
),
steps AS (
  SELECT *,
    lag(reading) OVER (PARTITION BY metric, region, minute_start ORDER BY metric_ts) AS before
  FROM readings
)
SELECT metric, region, minute_start, count(*) AS sample_count,
  sum(if(reading < before, reading, reading - before)) AS increase,
  increase * 1000 / (epoch_ms(max(metric_ts)) - epoch_ms(min(metric_ts))) AS rate_per_second
FROM steps
GROUP BY metric, region, minute_start
HAVING count(*) >= 2
