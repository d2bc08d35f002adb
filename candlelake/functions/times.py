"""Timestamp utilities for exchange wall-clock times. All results are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    current_timestamp,
    datediff,
    dayofmonth,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    make_date,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
    year,
)

from candlelake import market

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SQL_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MICROSECOND = timedelta(microseconds=1)
_ISO_TIME = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"
_DAY_FIRST_TIME = r"\A(\d\d?)/(\d\d?)/(\d{4})( \d\d:\d\d:\d\d|)\z"
_EPOCH_SECONDS = r"\A-?\d{1,11}\z"


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def read_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` with an optional time after `T` or a space. Return null for any other input."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def read_day_first_time(text: Column) -> Column:
    """Parse `d/M/yyyy` with an optional `HH:mm:ss`. Return null for any other input."""
    iso_text = regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1$4")
    return when(text.rlike(_DAY_FIRST_TIME), iso_text.try_cast("timestamp_ntz"))


def read_epoch_or_time(text: Column) -> Column:
    """Parse integer epoch seconds without time zone conversion, falling back to `read_time`."""
    epoch_timestamp = from_micros(text.try_cast("long") * 1_000_000)
    return when(text.rlike(_EPOCH_SECONDS), epoch_timestamp).otherwise(read_time(text))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    # Avoid timestamp_diff, which would interpret the value in the session time zone.
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - expr(
        _EPOCH
    )
    return call_function("div", elapsed, expr(_SQL_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a wall-clock timestamp."""
    return expr(_EPOCH) + expr(_SQL_MICROSECOND) * micros


def to_instant(timestamp: Column | str) -> Column:
    """Interpret a wall-clock timestamp as UTC. Needed for watermarks, which do not support TIMESTAMP_NTZ."""
    return timestamp_micros(to_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to its UTC wall-clock timestamp. Inverse of `to_instant`."""
    return from_micros(unix_micros(instant))


def to_exchange_time(instant: Column | str) -> Column:
    """Convert an absolute instant to the exchange's local time."""
    return convert_timezone(lit("UTC"), lit(market.TIME_ZONE), from_instant(instant))


def now() -> Column:
    """Return the exchange's local time at the start of the query or micro-batch."""
    return to_exchange_time(current_timestamp())


def floor_time(timestamp: Column | str, length: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of size `length`."""
    micros = to_micros(timestamp)
    return from_micros(micros - pmod(micros, lit(length // _MICROSECOND)))


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Derive the `year`, `month` and `day` partition columns used by lake tables."""
    return {
        "year": year(timestamp),
        "month": F.month(timestamp),
        "day": dayofmonth(timestamp),
    }


def in_session_sql(time_column: str, session: tuple[time, time]) -> str:
    """Build a SQL predicate that checks if the time of day is within `session` (inclusive), on any day of the week."""
    start, end = (
        (datetime.combine(date.min, bound) - datetime.min) // _MICROSECOND
        for bound in session
    )
    micros_per_day = timedelta(days=1) // _MICROSECOND
    return f"pmod(({time_column} - {_EPOCH}) DIV {_SQL_MICROSECOND} - {start}, {micros_per_day}) <= {end - start}"


def trading_session(time_column: str) -> Column:
    """Classify a timestamp as MORNING, AFTERNOON, ATC (closing auction) or AFTER_HOURS. Nulls stay null."""
    return (
        when(expr(in_session_sql(time_column, market.MORNING_SESSION)), "MORNING")
        .when(expr(in_session_sql(time_column, market.CLOSING_AUCTION)), "ATC")
        .when(expr(in_session_sql(time_column, market.AFTERNOON_SESSION)), "AFTERNOON")
        .when(isnotnull(time_column), "AFTER_HOURS")
    )


def weekdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) from `start_date` to `end_date`, inclusive."""
    offset = weekday(start_date)
    days_since_monday = datediff(end_date, start_date) + 1 + offset
    return (
        floor(days_since_monday / 7) * 5
        + least(days_since_monday % 7, lit(5))
        - least(offset, lit(5))
    )


def date_range_filter(time_column: str, start: date | None, end: date | None) -> Column:
    """Build a filter for lake rows dated from `start` to `end`, inclusive. None leaves that side unbounded.

    Filters on the date columns for partition pruning and on the timestamp for row group skipping.
    """
    day = make_date("year", "month", "day")
    timestamp = col(time_column)
    month = make_date("year", "month", lit(1))
    predicate = lit(True)
    if start:
        predicate &= (
            (month >= start.replace(day=1))
            & (day >= start)
            & (timestamp >= timestamp_ntz_literal(start))
        )
    if end:
        predicate &= (
            (month <= end)
            & (day <= end)
            & (timestamp < timestamp_ntz_literal(end + timedelta(days=1)))
        )
    return predicate
