-- uses: fulfilment_events
SELECT location, order_number, order_type, status,
  max(shown) FILTER (oltran IN ('CRT', 'Q2O')) AS order_dt,
  max(shown) FILTER (oltran = 'RLS') AS pick_strt_dt,
  max(shown) FILTER (oltran = 'PCK') AS pick_cmp_dt,
  max(shown) FILTER (oltran = 'OSC') AS stage_strt_dt,
  max(shown) FILTER (oltran = 'SPK') AS stage_cmp_dt,
  max(shown) FILTER (oltran = 'SPK') AS pack_strt_dt,
  max(shown) FILTER (oltran = 'SPK') AS pack_cmp_dt,
  max(shown) FILTER (oltran IN ('SVC', 'SHV')) AS ship_dt,
  max(shown) FILTER (oltran IN ('SVC', 'SHV')) AS invoice_dt,
  pick_sla, stage_sla, stage_cmp_sla, pack_sla, ship_sla
FROM (SELECT *, strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS shown FROM fulfilment_events)
GROUP BY ALL
