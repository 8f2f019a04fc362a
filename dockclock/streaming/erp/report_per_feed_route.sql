-- uses: erp_header_sink as raw_oeordh, erp_line_sink as raw_oeordl, erp_pick_sink as raw_wmopckh
-- uses: stored_and_feed_events as raw_otslog, feed_routes as ship_meth
-- uses: fulfilment_report
SELECT r.*, trim(dlvrcd, ' ') AS code
FROM fulfilment_report r
JOIN raw_oeordh ON brnch = location AND order_no = order_number
