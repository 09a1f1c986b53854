"""Event times, Seoul days and weeks, none of which depend on the session's time zone.

Operators carry a time as its epoch second, a plain bigint that is cheap to shuffle and compare.
It becomes a `timestamp_ntz` wall clock only in results.
"""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"

# The export writes UTC times as yyyy-MM-dd HH:mm:ss, usually followed by " UTC".
EVENT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z"
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_event_time(text: Column | str) -> Column:
    """The epoch second of `text`, or null unless that is a real time in exactly the export's form."""
    # A cast is several times faster than a parse by pattern, and refuses days such as November 31.
    clock = F.substring(text, 1, TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    return F.when(_to_column(text).rlike(EVENT_TIME_PATTERN), epoch_second(clock))


def date_pushdown_filter(text: Column | str, first: date, last: date) -> Column:
    """A filter that a scan can apply, and that every valid event time on the Seoul days `first` to `last` passes.

    Valid times sort as text, and Seoul is less than twelve hours ahead of UTC.
    """
    earliest = f"{first - timedelta(days=1)} 12" if first > date.min else ""
    return (_to_column(text) >= earliest) & (_to_column(text) < f"{last} 24")


def epoch_second(clock: Column | str) -> Column:
    """The epoch second of a `timestamp_ntz` that holds UTC in whole seconds."""
    return F.unix_timestamp(clock)


def epoch_micros(clock: Column | str) -> Column:
    """The epoch microsecond of a `timestamp_ntz` that holds UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _to_column(clock))


def epoch_second_floor(clock: Column | str) -> Column:
    """The epoch second of a `timestamp_ntz` that may have a fraction, which is cut off."""
    micros = epoch_micros(clock)
    return F.call_function("div", micros - F.pmod(micros, 1_000_000), F.lit(1_000_000))


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_to_ntz(second: Column | str) -> Column:
    """What a clock shows `second` seconds after it showed 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _to_column(second), _epoch_ntz())


def to_utc_ntz(instant: Column | str) -> Column:
    """The UTC wall clock of a timestamp that has a zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def period_number(second: Column | str, period_seconds: int) -> Column:
    """The number of the period of the given length in which `second` lies, counted from 1970."""
    return F.floor(_to_column(second) / period_seconds)


def seoul_second(second: Column | str) -> Column:
    """An epoch second, shifted by Seoul's offset from UTC at that moment."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(second), SEOUL))


def seoul_time(second: Column | str) -> Column:
    """The wall clock in Seoul at an epoch second."""
    return seconds_to_ntz(seoul_second(second))


def seoul_day_number(second: Column | str) -> Column:
    """The Seoul day of an epoch second, in days since 1970-01-01."""
    return period_number(seoul_second(second), DAY).cast("int")


def seoul_date(second: Column | str) -> Column:
    """The Seoul day of an epoch second."""
    return F.date_from_unix_date(seoul_day_number(second))


def week_start(day: Column | str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def week_label(monday: Column | str = "week") -> Column:
    """A week's Monday as the `week_start_kst` column of reports: yyyy-MM-dd text."""
    return _to_column(monday).cast("string").alias("week_start_kst")


def seoul_midnight(day: date) -> int:
    """The epoch second at which `day` begins in Seoul."""
    return int(datetime.combine(day, time(), ZoneInfo(SEOUL)).timestamp())
