"""Weekly demand forecast per department, for staffing."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import measures as M

WEEKS_PER_YEAR = 52
WEEKS_PER_QUARTER = 13


def _weekly_mean(start_week: int, end_week: int) -> Column:
    """Return mean appointments over an inclusive week range, counting empty weeks as 0."""
    return M.sum_or_zero("count", where=F.col("week").between(start_week, end_week)) / (
        end_week - start_week + 1
    )


def _shrunk_change(before: Column, after: Column) -> Column:
    """Return the change between two quarterly means, shrunk to account for sampling noise.

    Appointment counts have roughly Poisson variance. Subtracting that variance from the squared
    change preserves the trend of large departments and keeps small ones flat.
    """
    change = after - before
    noise_variance = (before + after) / WEEKS_PER_QUARTER
    return change * F.greatest(
        1 - F.try_divide(noise_variance, change * change), F.lit(0.0)
    )


def forecast_demand(
    data: DataFrame, start: datetime.date, horizon_weeks: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Return weekly forecast and actual appointments per department from Monday ``start``.

    The forecast is the mean of the last quarter plus the average of two estimates of change: the
    department's year-on-year drift, and its seasonal change over the same weeks a year earlier.
    Without a year of history, half the drift of the last two quarters is used.
    """
    if start.weekday() != 0:
        raise ValueError(f"The forecast must start on a Monday, not on {start:%A}")
    if not 1 <= horizon_weeks <= WEEKS_PER_YEAR - WEEKS_PER_QUARTER:
        raise ValueError("The horizon must lie between one week and three quarters")

    week = F.floor(F.datediff("appointment_date", F.lit(start)) / 7).alias("week")
    weekly_counts = data.dropna(subset="department").groupBy("department", week).count()

    quarter = WEEKS_PER_QUARTER
    year = WEEKS_PER_YEAR
    half_window = WEEKS_PER_QUARTER // 2
    horizon_structs = [
        F.struct(
            F.lit(offset).alias("ahead"),
            M.sum_or_zero("count", where=F.col("week") == offset).alias(
                "actual_appointments"
            ),
            _weekly_mean(
                offset - year - half_window, offset - year + half_window
            ).alias("season_last_year"),
        )
        for offset in range(horizon_weeks)
    ]
    history = weekly_counts.groupBy("department").agg(
        F.min("week").alias("first_week"),
        _weekly_mean(-quarter, -1).alias("level"),
        _weekly_mean(-2 * quarter, -quarter - 1).alias("level_last_quarter"),
        _weekly_mean(-year - quarter, -year - 1).alias("level_last_year"),
        F.array(*horizon_structs).alias("weeks"),
    )

    level = F.col("level")
    last_year = F.col("level_last_year")
    last_quarter = F.col("level_last_quarter")
    first_week = F.col("first_week")
    weeks_from_level = F.col("ahead") + 1 + half_window
    yearly_drift = _shrunk_change(last_year, level) * weeks_from_level / year
    seasonal_change = _shrunk_change(last_year, F.col("season_last_year"))
    quarterly_drift = _shrunk_change(last_quarter, level) * weeks_from_level / quarter
    expected_change = (
        F.when(
            (first_week <= -year - quarter) & (last_year > 0),
            (yearly_drift + seasonal_change) / 2,
        )
        .when((first_week <= -2 * quarter) & (last_quarter > 0), quarterly_drift / 2)
        .otherwise(0.0)
    )
    return (
        history.filter(first_week < 0)
        .select("*", F.inline("weeks"))
        .select(
            "department",
            F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
            "actual_appointments",
            F.greatest(level + expected_change, F.lit(0.0)).alias(
                "forecast_appointments"
            ),
        )
    )
