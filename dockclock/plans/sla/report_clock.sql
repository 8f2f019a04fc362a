SELECT TIMESTAMPTZ '2025-12-23 00:00:00+00' AS clock
