SELECT TIMESTAMPTZ '2025-06-23' AS first_ts, TIMESTAMPTZ '2025-12-23' AS last_ts
