-- uses: route_file_load as ship_meth, order_verdicts
FROM order_verdicts
