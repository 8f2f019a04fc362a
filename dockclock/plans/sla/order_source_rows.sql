SELECT 'raw_oeordh' AS table_name, brnch AS branch_id, order_no AS order_id, cusno AS customer_no,
  otype AS order_kind, rstat AS record_state, dlvrcd AS ship_method
FROM raw_oeordh
UNION ALL BY NAME
SELECT 'raw_oeordl' AS table_name, lbrnch AS branch_id, lorder AS order_id, lline AS line_no,
  rstat AS record_state, iexch AS exchange_flag, boqty AS backorder_qty
FROM raw_oeordl
UNION ALL BY NAME
SELECT 'raw_wmopckh' AS table_name, obr AS branch_id, ono AS order_id, oco AS company,
  owhse AS warehouse
FROM raw_wmopckh
UNION ALL BY NAME
SELECT 'raw_otslog' AS table_name, olbran AS branch_id, olord AS order_id, oltran AS event_code,
  oltdat AS event_date, olttim AS event_time
FROM raw_otslog
