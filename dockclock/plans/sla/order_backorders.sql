SELECT lbrnch AS branch_id, lorder AS order_id,
  bool_or(boqty > 0) AS has_backorder, sum(boqty)::BIGINT AS total_backorder_qty
FROM raw_oeordl
WHERE rstat NOT IN (0, 9) AND coalesce(iexch, '') NOT IN ('D', 'J')
GROUP BY ALL
