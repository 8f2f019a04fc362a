"""Date and timestamp helpers. All use UTC, regardless of the session time zone.

Parsers return null for invalid input instead of raising, so one bad row cannot fail a job.
"""

from datetime import UTC, datetime, timedelta

MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Epoch values at or above this are milliseconds; as seconds they would be after the year 5000.
_MIN_EPOCH_MILLIS = 10**11
# Years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = "-62135596800000 AND 253402300799999"


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a constant SQL timestamp expression."""
    return f"timestamp_micros({epoch_micros(dt)})"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start``, both truncated to seconds to match the event log."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def add_seconds(ts: str, seconds: str) -> str:
    """Add a number of seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + 1000000L * ({seconds}))"


def floor_time(ts: str, bucket_seconds: int | str) -> str:
    """Round a timestamp down to the start of its time bucket."""
    return f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {bucket_seconds}))"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {DAY}) AS INT))"


def utc_hour(ts: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"(pmod(unix_seconds({ts}), {DAY}) DIV {HOUR})"


def format_utc(ts: str) -> str:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    ts_ntz = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )
    return f"CAST({ts_ntz} AS STRING)"


def _try_make_date(year: str, month: str, day: str) -> str:
    """Build a date, or null if invalid. Validating first is much faster than catching errors."""
    return f"""CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 THEN
        CASE WHEN {day} >= 1 AND {day} <= day(last_day(make_date({year}, {month}, 1)))
             THEN make_date({year}, {month}, {day}) END END"""


def event_time(date: str, time: str) -> str:
    """Build a timestamp from a YYYYMMDD integer and an HH:MM:SS or unpadded HHMMSS string."""
    year = f"if({date} >= 10000000, {date} DIV 10000, NULL)"
    parsed_date = _try_make_date(year, f"{date} DIV 100 % 100", f"{date} % 100")
    well_formed = rf"if({time} RLIKE r'\A(?:\d{{1,6}}|\d\d:\d\d:\d\d)\z', {time}, NULL)"
    # Keep the condition innermost so common subexpression elimination parses the string only once.
    hhmmss = f"CAST(replace({well_formed}, ':', '') AS INT)"
    hours = f"{hhmmss} DIV 10000"
    minutes = f"{hhmmss} DIV 100 % 100"
    seconds = f"{hhmmss} % 100"
    return f"""CASE WHEN {hours} < 24 AND {minutes} < 60 AND {seconds} < 60 THEN timestamp_seconds(
        unix_date({parsed_date}) * {DAY}L + {hours} * {HOUR} + {minutes} * {MINUTE} + {seconds}) END"""


def header_date(date_int: str) -> str:
    """Parse an order header date encoded as either MMDDYYYY or ordinal YYDDD."""
    calendar_date = _try_make_date(
        f"{date_int} % 10000", f"{date_int} DIV 1000000", f"{date_int} DIV 10000 % 100"
    )
    year = f"2000 + {date_int} DIV 1000"
    ordinal_date = (
        f"date_add(make_date({year}, 1, 1), CAST({date_int} % 1000 - 1 AS INT))"
    )
    return f"""CASE WHEN {date_int} BETWEEN 1000000 AND 99999999 THEN {calendar_date}
        WHEN {date_int} BETWEEN 1 AND 99999 THEN if(year({ordinal_date}) = {year}, {ordinal_date}, NULL) END"""


def parse_date_int(text: str) -> str:
    """Convert 'YYYY-MM-DD' to a YYYYMMDD integer. Checks the format, not that the date exists."""
    return rf"""CASE WHEN {text} RLIKE r'\A\d{{4}}-\d\d-\d\d\z'
        THEN CAST(replace({text}, '-', '') AS INT) END"""


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 date or datetime in extended or basic format. The default zone is UTC."""
    zone_pattern = r"Z|[+-]\d\d(?::?\d\d)?"
    canonical_pattern = (
        rf"r'\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{zone_pattern})\z'"
    )
    time_pattern = r"T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?"
    general_pattern = (
        rf"r'\A(\d{{4}})(-?)(\d\d)\2(\d\d)(?:{time_pattern}({zone_pattern})?)?\z'"
    )
    extended = f"regexp_replace({text}, {general_pattern}, '$1-$3-$4T$5:$7:$8.$9 $10')"
    normalized = f"regexp_replace(regexp_replace({extended}, '(?<=[T:.])(?=[:. ])', '0'), ' $', 'Z')"
    return f"""try_cast(CASE WHEN {text} RLIKE {canonical_pattern} THEN {text}
        WHEN {text} RLIKE {general_pattern} THEN {normalized} END AS TIMESTAMP)"""


def parse_unix_timestamp(epoch: str) -> str:
    """Convert decimal epoch seconds or milliseconds to a timestamp with millisecond precision."""
    millis = f"round(if({epoch} < {_MIN_EPOCH_MILLIS}, {epoch} * 1000, {epoch}))"
    return f"""CASE WHEN {millis} BETWEEN {_EPOCH_MILLIS_RANGE}
        THEN timestamp_millis(CAST({millis} AS BIGINT)) END"""


def round_to_millisecond(ts: str) -> str:
    """Round a timestamp half up to the nearest millisecond."""
    return f"timestamp_millis(unix_millis(timestamp_micros(unix_micros({ts}) + 500)))"
