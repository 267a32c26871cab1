"""Shared aggregate expressions that keep metric definitions consistent across reports.

All support partial aggregation, so each task shuffles one row per group regardless of its size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment statuses.
PAID = "Paid"
PENDING = "Pending"
WAIVED = "Waived"
UNCOLLECTED_STATUSES = (PENDING, WAIVED)

# Appointment statuses in the star schema tables.
COMPLETED = "Completed"
NO_SHOW = "No-show"


def rows() -> Column:
    """Count all rows."""
    return F.count(F.lit(1))


def booked_count() -> Column:
    """Count appointments with a non-null ``patient_id``. This is not a distinct patient count."""
    return F.count("patient_id")


def attended() -> Column:
    """Count appointments where ``attended`` is true."""
    return F.count_if("attended")


def attendance_rate() -> Column:
    """Return the fraction (0 to 1) of appointments attended, ignoring null attendance."""
    return F.try_divide(attended(), F.count("attended"))


def attendance_pct() -> Column:
    """Return :func:`attendance_rate` as a percentage."""
    return percent(attended(), F.count("attended"))


def attended_pct_of_booked() -> Column:
    """Return catalogue attendance: the percentage of :func:`booked_count`, to two decimals."""
    return F.round(percent(attended(), booked_count()), 2)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def revenue() -> Column:
    """Return total revenue."""
    return sum_or_zero("revenue")


def total_fees(*statuses: str) -> Column:
    """Sum session fees for the given payment statuses, or for all rows if none are given."""
    return sum_or_zero(
        "session_fee", F.col("payment_status").isin(*statuses) if statuses else None
    )


def mean_satisfaction() -> Column:
    """Return the mean of the non-null satisfaction scores."""
    return F.avg("satisfaction_score")


def mean_wait_days() -> Column:
    """Return the mean number of days between booking and appointment."""
    return F.avg("wait_time_days")


def valid_rating(column: str) -> Column:
    """Return the feedback rating if it is between 1 and 10, otherwise null."""
    return F.when(F.col(column).between(1, 10), F.col(column))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def top_by_score(name_col: str, score_col: str) -> Column:
    """Return a struct with the highest-scoring name and its score, breaking ties by smallest name.

    Rows with a null name or score are ignored. The result is null if no rows remain.
    """
    name, score = F.col(name_col), F.col(score_col)
    sort_key = F.struct(
        (-score).alias("order"), name.alias("name"), score.alias("score")
    )
    return F.min(F.when(name.isNotNull() & score.isNotNull(), sort_key))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
