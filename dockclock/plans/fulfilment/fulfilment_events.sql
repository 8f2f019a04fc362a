-- uses: fulfilment_targets, timed_events
WITH dated AS (
  SELECT t.*, h.kafka_offset AS latest_offset, h.received_at AS last_updated,
    CASE WHEN fdate BETWEEN 0 AND 99999
      THEN make_date(2000 + fdate // 1000, 1, 1) + (fdate % 1000 - 1)
    END AS ordinal,
    CASE
      WHEN fdate BETWEEN 1000000 AND 99999999
        THEN try_strptime(lpad(fdate::VARCHAR, 8, '0'), '%m%d%Y')
      WHEN year(ordinal) = 2000 + fdate // 1000 THEN ordinal
    END AS order_day
  FROM fulfilment_targets t
  JOIN raw_oeordh h ON brnch = location AND order_no = order_number
)
SELECT dated.*, oltran, event_ts, received_at,
  coalesce(
    arg_max(label, step) FILTER (oltdat IS NOT NULL) OVER (PARTITION BY location, order_number),
    if(has_backorder, 'BO', ' ')
  ) AS status
FROM dated
LEFT JOIN timed_events
  ON olbran = location AND olord = order_number AND olodat = strftime(order_day, '%Y%m%d')::INT
LEFT JOIN (
  VALUES ('RLS', 1, 'PickS'), ('PCK', 2, 'PickC'), ('OSC', 3, 'StageS'), ('SPK', 4, 'StageC'),
    ('SVC', 5, 'Ship'), ('SHV', 5, 'Ship')
) s (oltran, step, label) USING (oltran)
