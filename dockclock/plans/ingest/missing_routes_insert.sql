-- uses: route_file_load
SELECT *, false AS is_new FROM ship_meth
UNION ALL
SELECT DISTINCT h.brnch, h.dlvrcd, f.route_type,
  CASE WHEN f.route_type IS NULL THEN 'Ecom' ELSE f.route_type || '-Route' END, true
FROM raw_oeordh h
LEFT JOIN route_file_load f ON f.branch = h.brnch AND f.dlvrcd = h.dlvrcd
WHERE h.dlvrcd IS NOT NULL
  AND NOT EXISTS (FROM ship_meth s WHERE s.branch = h.brnch AND s.dlvrcd = h.dlvrcd)
