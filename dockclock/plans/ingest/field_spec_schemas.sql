WITH body AS (
  SELECT *, string_split(line_text, ',') AS pieces
  FROM setup_files
  WHERE regexp_full_match(file_name, '.+-(key|value)\.csv') AND regexp_matches(line_text, '\S')
  QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT
  regexp_replace(file_name, '-(key|value)\.csv$', '') AS kafka_topic,
  CASE WHEN file_name LIKE '%-key.csv' THEN 'key' ELSE 'value' END AS side,
  (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS field_no,
  regexp_replace(pieces[1], '^\s+|\s+$', '', 'g') AS field_name,
  coalesce(
    nullif(regexp_extract(replace(pieces[2], '"', ''), '^\s*(double|long|int|boolean)\s*$', 1), ''),
    'string'
  ) AS field_type
FROM body
WHERE len(pieces) > 1
