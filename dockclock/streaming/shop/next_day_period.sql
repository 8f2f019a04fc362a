SELECT TIMESTAMPTZ '2025-06-24' AS first_ts, TIMESTAMPTZ '2025-12-24' AS last_ts
