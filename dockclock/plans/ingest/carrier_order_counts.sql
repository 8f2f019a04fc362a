WITH carriers AS (
  SELECT
    nullif(trim(split_part(line_text, ',', 1), ' '), '') AS code,
    nullif(trim(split_part(line_text, ',', 2), ' '), '') AS service,
    nullif(trim(split_part(line_text, ',', 3), ' '), '') AS carrier
  FROM setup_files
  WHERE file_name = 'ship_code.csv' AND line_no > 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
)
SELECT brnch, carrier, service, count(*) AS order_count
FROM raw_oeordh
LEFT JOIN carriers ON code = trim(dlvrcd, ' ')
WHERE otype = 3 AND rstat NOT IN (0, 9)
GROUP BY ALL
