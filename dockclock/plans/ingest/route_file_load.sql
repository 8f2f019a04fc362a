WITH split AS (
  SELECT line_no,
    [nullif(regexp_replace(f, '^\s+|\s+$', '', 'g'), '') FOR f IN string_split(line_text, ',')] AS f
  FROM setup_files
  WHERE file_name = 'ship_meth.csv'
)
SELECT
  try_cast(regexp_extract(f[1], '^[+-]?[0-9]+') AS INT)::BIGINT AS branch,
  f[2] AS dlvrcd, f[3] AS route_type, f[4] AS route_name
FROM split
WHERE branch IS NOT NULL AND length(f[2]) <= 10
  AND coalesce(length(f[3]), 0) <= 1 AND coalesce(length(f[4]), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY branch, dlvrcd ORDER BY line_no DESC) = 1
