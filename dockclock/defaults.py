"""Default as-of times and dashboard time ranges for jobs.

Jobs never read the system clock themselves, so every run is reproducible. Scheduled runs pass in
the current time; the defaults are relative to the snapshot time of the stored tables.
"""

from datetime import UTC, datetime, timedelta

from dockclock.functions.filters import TimeRange

SNAPSHOT_TIME = datetime(2025, 12, 23, tzinfo=UTC)
NEXT_DAY_TIME = SNAPSHOT_TIME + timedelta(days=1)

LAST_SIX_HOURS = TimeRange(SNAPSHOT_TIME - timedelta(hours=6), SNAPSHOT_TIME)
LAST_30_DAYS = TimeRange(SNAPSHOT_TIME - timedelta(days=30), SNAPSHOT_TIME)
LAST_SIX_MONTHS = TimeRange(datetime(2025, 6, 23, tzinfo=UTC), SNAPSHOT_TIME)
SIX_MONTHS_TO_NEXT_DAY = TimeRange(datetime(2025, 6, 24, tzinfo=UTC), NEXT_DAY_TIME)
