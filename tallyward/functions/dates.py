"""Parsing of manually entered dates, and calendar labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def parse_date(text: Column) -> Column:
    """Parse ``year-month-day`` or ``day/month/year``; null for other formats and invalid dates.

    The patterns validate the format, because Spark's cast alone would accept padding, a missing
    day or a trailing time. The cast then rejects invalid calendar dates.
    """
    reordered = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    iso_text = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN), reordered
    )
    return iso_text.try_cast("date")


def _name_at_position(names: str, position: Column) -> Column:
    # Without the null check, Spark's generated code returns the last name for a null position.
    return F.when(
        position.isNotNull(), F.element_at(F.split(F.lit(names), " "), position)
    )


def month_name(month_number: Column) -> Column:
    """Map 1-12 to 'January' through 'December'."""
    return _name_at_position(MONTH_NAMES, month_number)


def month_abbreviation(month_number: Column) -> Column:
    """Map 1-12 to 'Jan' through 'Dec'."""
    return F.substring(month_name(month_number), 1, 3)


def iso_day_of_week(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def day_name(number: Column) -> Column:
    """Map 1-7 to 'Monday' through 'Sunday'."""
    return _name_at_position(DAY_NAMES, number)


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def period(date: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 202403, for use as a partition key."""
    return F.year(date) * 100 + F.month(date)


def year_month(date: Column | str) -> Column:
    """Format the date as 'YYYY-MM'."""
    return F.date_format(date, "yyyy-MM")
