WITH landed AS (
  SELECT 'raw_oeordh' AS table_name, brnch, order_no, received_at, to_json(t) AS whole
  FROM raw_oeordh t
  UNION ALL SELECT 'raw_oeordl', lbrnch, lorder, received_at, to_json(t) FROM raw_oeordl t
  UNION ALL SELECT 'raw_wmopckh', obr, ono, received_at, to_json(t) FROM raw_wmopckh t
  UNION ALL SELECT 'raw_otslog', olbran, olord, received_at, to_json(t) FROM raw_otslog t
)
SELECT table_name,
  count(whole) AS row_count,
  count(whole) - count(DISTINCT whole) AS surplus_rows,
  count(whole) FILTER (h.brnch IS NULL) AS orphan_rows,
  count(whole) FILTER (l.received_at IS NULL) AS unstamped_rows,
  max(l.received_at) AS latest_received_at
FROM (VALUES ('raw_oeordh'), ('raw_oeordl'), ('raw_wmopckh'), ('raw_otslog')) expected (table_name)
LEFT JOIN landed l USING (table_name)
LEFT JOIN raw_oeordh h ON h.brnch = l.brnch AND h.order_no = l.order_no
GROUP BY ALL
