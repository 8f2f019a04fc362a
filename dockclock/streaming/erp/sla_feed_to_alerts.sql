-- uses: erp_header_sink as raw_oeordh, erp_line_sink as raw_oeordl
-- uses: stored_and_feed_events as raw_otslog, next_day_clock as report_clock
-- uses: breach_alerts_stream
FROM breach_alerts_stream
