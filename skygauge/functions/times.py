"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

Values are never interpreted as local time, so results don't depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, trunc, unix_date, unix_micros, when

from skygauge.functions.columns import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
HOUR = timedelta(hours=1)

# Record date format: a four-digit year, with optional zero padding in the other fields.
DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9][0-9]?-[0-9][0-9]? [0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?\z"
)

# Epoch second bounds for the years 1 to 9999, the range that this format can represent.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_date(text: ColumnOrName) -> Column:
    """Parse a record's date string as a timestamp; null if it is malformed or not a valid date."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def start_of_day(day: date | Column) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return when(in_range, _add_to_epoch(seconds, timedelta(seconds=1)))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _add_to_epoch(unix_micros(timestamp), timedelta(microseconds=1))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since the epoch."""
    return unix_date(day_of(timestamp))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch, so consecutive hours differ by one."""
    return epoch_day(timestamp).cast("bigint") * 24 + hour(timestamp)


def hour_start(hours: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return _add_to_epoch(as_column(hours), HOUR)


def within_days(timestamp: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is within an inclusive date range. Pushes down to Parquet."""
    timestamp = as_column(timestamp)
    return (timestamp >= start_of_day(first_day)) & (
        timestamp < start_of_day(last_day + timedelta(days=1))
    )


def lookback_date_range(
    as_of: datetime | None = None, days_back: int = 30
) -> tuple[date, date]:
    """Return the UTC start and end dates of a lookback window ending at ``as_of`` (default now)."""
    as_of = as_of or datetime.now(UTC)
    end_date = (as_of.astimezone(UTC) if as_of.tzinfo else as_of).date()
    return end_date - timedelta(days=days_back), end_date


def _add_to_epoch(count: Column, unit: timedelta) -> Column:
    return start_of_day(EPOCH) + lit(unit) * count
