"""Number formatting for exported reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a digit followed by any number of digit pairs and a final group of three.
_INDIAN_GROUPING_PATTERN = r"(\d)(?=(?:\d\d)*\d{3}$)"


def rupees(amount: Column) -> Column:
    """Format whole rupees in Indian grouping: 1234567.9 as '₹12,34,567', null as '₹0'."""
    digits = F.coalesce(amount, F.lit(0)).try_cast("long").cast("string")
    return F.concat(
        F.lit("₹"), F.regexp_replace(digits, _INDIAN_GROUPING_PATTERN, "$1,")
    )


def grouped(number: Column, decimals: int = 0) -> Column:
    """Format a number with comma thousands separators, rounding half to even."""
    return F.format_number(F.bround(number, decimals), decimals)


def money(amount: Column, prefix: str = "INR ") -> Column:
    """An amount with two decimals, as in 'INR 1,234,567.50'."""
    return F.concat(F.lit(prefix), grouped(amount, 2))


def percentage(value: Column) -> Column:
    """Format a value from 0 to 100 with one decimal, as in '85.0%'."""
    return F.concat(grouped(value, 1), F.lit("%"))
