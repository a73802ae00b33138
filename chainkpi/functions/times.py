"""UTC date and time helpers. They operate on epoch values, so the session time zone has no effect."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime | date) -> datetime:
    """Convert `dt` to UTC. A naive datetime is treated as UTC, and a date as midnight UTC."""
    if not isinstance(dt, datetime):
        return datetime.combine(dt, time(), UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime | date) -> int:
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime | date) -> Column:
    """Return `dt` as a timestamp literal. Comparisons with it are pushed down to the scan."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_interval(ts: Column | str, interval_seconds: int) -> Column:
    """Truncate `ts` to the start of its interval. Intervals are aligned to the Unix epoch."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(interval_seconds)))


def utc_hour(ts: Column | str) -> Column:
    return truncate_to_interval(ts, SECONDS_PER_HOUR)


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return F.trunc(utc_day(ts), "week")


def start_of_day(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def truncate_to_second(ts: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts))


def age_seconds(ts: Column | str, as_of: datetime | None) -> Column:
    """Return the seconds from `ts` to `as_of`, or to query time if `as_of` is None. Negative for a future `ts`."""
    now_micros = (
        F.unix_micros(F.current_timestamp())
        if as_of is None
        else F.lit(epoch_micros(as_of))
    )
    return (now_micros - F.unix_micros(ts)) / MICROS_PER_SECOND
