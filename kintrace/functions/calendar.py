"""Date, age and reporting period expressions. Timestamps are local, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    trunc,
    when,
    year,
)

from kintrace.functions import ColumnOrName, as_column

# A reporting period closes on this day of the month.
CLOSING_DAY = 20


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def in_date_range(
    timestamp: ColumnOrName, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether a timestamp's date is between `first` and `last`, inclusive. Either bound may be omitted."""
    day = day_of(timestamp)
    if first and last:
        # For an empty range, a literal false lets Spark prune the dependent plan without scanning any data.
        return day.between(first, last) if first <= last else lit(False)
    if first:
        return day >= first
    return day <= last if last else day.isNotNull()


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds between two local timestamps, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return a sort key that reverses the order of `timestamp`, for use in struct comparisons."""
    return lit("1970-01-01").cast("timestamp_ntz") - as_column(timestamp)


def age_in_years(birthdate: ColumnOrName, as_of: date) -> Column:
    """Return age in completed years, truncated toward zero. A 29 February birthday is 1 March in non-leap years."""
    birth_yyyymmdd = (
        year(birthdate).cast("long") * 10_000
        + month(birthdate) * 100
        + dayofmonth(birthdate)
    )
    return ((int(f"{as_of:%Y%m%d}") - birth_yyyymmdd) / 10_000).cast("long")


def month_label(day: ColumnOrName) -> Column:
    """Format a date's calendar month as yyyyMM."""
    return date_format(day, "yyyyMM")


def period_month(day: ColumnOrName, always_next_month: bool = False) -> Column:
    """Return the first day of a date's reporting month.

    Dates after `CLOSING_DAY` roll over to the month they fall in 30 days later, so the last days of January
    skip February. Published figures follow that rule; set `always_next_month` to use the following month instead.
    """
    rollover_date = add_months(day, 1) if always_next_month else date_add(day, 30)
    return trunc(
        when(dayofmonth(day) > CLOSING_DAY, rollover_date).otherwise(as_column(day)),
        "month",
    )


def reporting_period(day: ColumnOrName, always_next_month: bool = False) -> Column:
    """Return a date's reporting period as yyyyMM. See `period_month`."""
    return month_label(period_month(day, always_next_month))


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from the month of `first` to the month of `last`, inclusive."""
    month_indexes = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indexes]
