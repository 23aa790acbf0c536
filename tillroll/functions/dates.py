"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    pmod,
    unix_micros,
    when,
)

from tillroll.functions import ColumnOrName, as_column

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in strict ``YYYY-MM-DD`` format."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_key(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")


def year_key(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY``."""
    return date_format(day, "yyyy")


def year_of(day: ColumnOrName) -> Column:
    """Extract the year from a date as a long."""
    return F.year(day).cast("long")


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, which is cheap to group by and consecutive across years."""
    return F.year(day) * 12 + F.month(day) - 1


def format_month_number(month: ColumnOrName) -> Column:
    """Format a ``month_number`` as ``YYYY-MM``."""
    month = as_column(month)
    return format_string("%04d-%02d", floor(month / 12), month % 12 + 1)


def parse_month_number(year_month: str) -> Column:
    """Parse a ``YYYY-MM`` string into a ``month_number``."""
    return month_number(lit(date.fromisoformat(f"{year_month}-01")))


def days_in_month(month: ColumnOrName) -> Column:
    """Return the number of days in a month, given its ``month_number``."""
    month = as_column(month)
    return F.day(last_day(make_date(floor(month / 12), month % 12 + 1, lit(1))))


def in_years(day: ColumnOrName, *years: int) -> Column:
    """Check whether a date falls in any of ``years``, using date ranges to allow predicate pushdown."""
    predicate = lit(False)
    for year in years:
        predicate |= as_column(day).between(date(year, 1, 1), date(year, 12, 31))
    return predicate


def shift_date(
    day: ColumnOrName, days: Column | int, cap: date | None = None
) -> Column:
    """Add ``days`` to ``day``, limiting the result to ``cap`` if given. Null dates stay null."""
    shifted = date_add(day, lit(days).cast("int"))
    return shifted if cap is None else when(shifted > cap, lit(cap)).otherwise(shifted)


def time_bucket(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY_MICROS).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return unix_micros(end) - unix_micros(start)
