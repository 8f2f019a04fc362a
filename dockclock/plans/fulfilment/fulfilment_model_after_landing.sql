-- uses: erp_header_sink as raw_oeordh, erp_line_sink as raw_oeordl, erp_pick_sink as raw_wmopckh
-- uses: fulfilment_model
SELECT * FROM fulfilment_model
