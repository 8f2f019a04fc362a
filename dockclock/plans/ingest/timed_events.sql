SELECT *,
  CASE WHEN oltdat BETWEEN 10000000 AND 99999999 THEN
    CASE
      WHEN regexp_full_match(olttim, '[0-9]{1,6}')
        THEN try_strptime(oltdat || ' ' || lpad(olttim, 6, '0'), '%Y%m%d %H%M%S')
      WHEN regexp_full_match(olttim, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(oltdat || ' ' || olttim, '%Y%m%d %H:%M:%S')
    END
  END::TIMESTAMPTZ AS event_ts
FROM raw_otslog
