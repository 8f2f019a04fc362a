SELECT TIMESTAMPTZ '2025-12-24 00:00:00+00' AS clock
