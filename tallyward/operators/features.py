"""Derived columns of the flat appointment table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import bands, dates
from tallyward.functions.measures import PAID
from tallyward.functions.text import to_flag

FLAG_COLUMNS = ("attended", "date_fixed_flag", "is_weekend")


def normalize_booleans(
    table: DataFrame, columns: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Convert flags such as 1, Yes or True to booleans, so reports can also run on exports."""
    return table.withColumns({name: to_flag(F.col(name)) for name in columns})


def add_calendar(table: DataFrame, date: str = "appointment_date") -> DataFrame:
    """Add month (full name), month_num, year and quarter ('Q1' to 'Q4')."""
    return table.withColumns(
        {
            "month": dates.month_name(F.month(date)),
            "month_num": F.month(date),
            "year": F.year(date),
            "quarter": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        }
    )


def add_age_group(table: DataFrame) -> DataFrame:
    """Add the patient's reporting age_group."""
    return table.withColumn("age_group", bands.age_group(F.col("patient_age")))


def add_revenue(table: DataFrame) -> DataFrame:
    """Add revenue: the session fee if paid, regardless of attendance, and otherwise 0."""
    is_paid = F.col("payment_status") == PAID
    return table.withColumn(
        "revenue", F.when(is_paid, F.col("session_fee")).otherwise(0.0)
    )


def add_weekend_flag(table: DataFrame, date: str = "appointment_date") -> DataFrame:
    """Add is_weekend."""
    return table.withColumn("is_weekend", dates.is_weekend(date))


def add_reporting_columns(table: DataFrame) -> DataFrame:
    """Add all derived columns stored in the cleaned table."""
    return (
        table.transform(add_calendar)
        .transform(add_age_group)
        .transform(add_revenue)
        .transform(add_weekend_flag)
    )


def add_dashboard_calendar(
    table: DataFrame, date: str = "appointment_date"
) -> DataFrame:
    """Add month_abbr, day_name and the ISO week_num."""
    return table.withColumns(
        {
            "month_abbr": dates.month_abbreviation(F.month(date)),
            "day_name": dates.day_name(dates.iso_day_of_week(date)),
            "week_num": F.weekofyear(date),
        }
    )


def add_crisis_flag(table: DataFrame) -> DataFrame:
    """Add is_crisis: whether the appointment type mentions a crisis or an emergency."""
    return table.withColumn(
        "is_crisis", bands.mentions_crisis(F.col("appointment_type"))
    )


def report_band(table: DataFrame, score: str) -> DataFrame:
    """Add the workbook's performance_band for a score column."""
    return table.withColumn("performance_band", bands.report_band(F.col(score)))


def dashboard_band(table: DataFrame, score: str) -> DataFrame:
    """Add the dashboard's performance_band for a score column."""
    return table.withColumn("performance_band", bands.dashboard_band(F.col(score)))
