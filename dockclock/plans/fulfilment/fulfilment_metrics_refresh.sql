-- uses: fulfilment_events
SELECT location, order_number, order_type, status,
  max(received_at) FILTER (oltran IN ('CRT', 'Q2O')) AS order_dt,
  max(received_at) FILTER (oltran = 'RLS') AS pick_strt_dt,
  max(received_at) FILTER (oltran = 'PCK') AS pick_cmp_dt,
  max(received_at) FILTER (oltran = 'OSC') AS stage_strt_dt,
  max(received_at) FILTER (oltran = 'SPK') AS stage_cmp_dt,
  max(received_at) FILTER (oltran IN ('SVC', 'SHV')) AS ship_dt,
  pick_sla, stage_sla, pack_sla, ship_sla,
  (
    max(received_at) FILTER (oltran = 'PCK')
    > min(received_at + to_minutes(pick_sla)) FILTER (oltran = 'RLS')
  ) IS TRUE AS pick_sla_breached,
  latest_offset, last_updated
FROM fulfilment_events
GROUP BY ALL
