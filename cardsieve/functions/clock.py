"""Date and timestamp helpers.

Hours and days are in UTC. They are computed from epoch microseconds, so results are independent of the
session time zone and daylight saving time. Naive Python datetimes are treated as UTC.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MIN_EPOCH_MICROS = -(2**63)


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert `dt` to microseconds since the Unix epoch."""
    return timedelta_to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def to_calendar_date(dt: datetime) -> date:
    """Return the UTC date of `dt`."""
    return (dt.astimezone(UTC) if dt.tzinfo else dt).date()


def timestamp_literal(dt: datetime) -> Column:
    """Convert `dt` to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def window_start(as_of: datetime | None, lookback: timedelta) -> Column:
    """Return the start of the lookback window ending at `as_of`, or at the current time if `as_of` is None."""
    return timestamp_literal((as_of or datetime.now(UTC)) - lookback)


def floor_to(micros: Column, step: int) -> Column:
    """Floor `micros` to a multiple of `step`, including pre-epoch values, clamping to the minimum timestamp."""
    return F.coalesce(
        F.try_subtract(micros, F.pmod(micros, F.lit(step))), F.lit(_MIN_EPOCH_MICROS)
    )


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds, rounding toward the epoch. Safe for timestamps beyond 2038."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - micros % MICROS_PER_SECOND)


def days_to_date(epoch_days: Column) -> Column:
    """Convert epoch days to a date, or null if out of range."""
    return F.date_from_unix_date(epoch_days.try_cast("int"))


def hour_bucket(ts: Column | str) -> Column:
    """Floor a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast("int")
    )


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR
    ).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(ts)) + 1


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in completed years on `as_of`, or null if `birth_date` is later."""
    before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )
