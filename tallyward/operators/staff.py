"""Department and therapist metrics for the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.operators.features import add_crisis_flag, dashboard_band
from tallyward.operators.totals import with_total_row
from tallyward.operators.workbook import department_scorecard

TREND_WEEKS = 4


def department_satisfaction(data: DataFrame) -> DataFrame:
    """Return the appointment count and mean satisfaction per department."""
    return department_scorecard(data).select(
        "department", "total_appointments", "avg_satisfaction"
    )


def department_revenue_tree(data: DataFrame) -> DataFrame:
    """Return revenue and attendance per department, plus a root row for all departments.

    The root row's attendance is a revenue-weighted average.
    """
    departments = data.groupBy(F.col("department").alias("label")).agg(
        *M.alias_columns(earned=M.revenue(), pct=M.attendance_pct())
    )
    revenue, pct = F.col("earned"), F.col("pct")
    weighted_pct = F.try_divide(
        F.sum(revenue * pct), M.sum_or_zero(revenue, where=pct.isNotNull())
    )
    tree = with_total_row(
        departments,
        "label",
        "Departments",
        revenue=M.sum_or_zero(revenue),
        attendance_pct=F.when(F.grouping("label") == 1, weighted_pct).otherwise(
            F.max(pct)
        ),
    )
    return tree.select(
        F.col("is_total").alias("is_root"), "label", "revenue", "attendance_pct"
    )


def therapist_scorecard(data: DataFrame) -> DataFrame:
    """Return workload, metrics and performance band per therapist name, busiest first.

    Therapists who share a name are aggregated together.
    """
    return (
        add_crisis_flag(data)
        .dropna(subset="therapist_name")
        .groupBy("therapist_name")
        .agg(
            M.booked_count().alias("total_sessions"),
            M.attendance_pct().alias("attendance_pct"),
            M.mean_satisfaction().alias("avg_satisfaction"),
            M.revenue().alias("revenue"),
            F.count_if("is_crisis").alias("crisis_sessions"),
        )
        .transform(dashboard_band, "avg_satisfaction")
        .orderBy(F.desc("total_sessions"), "therapist_name")
    )


def workload_satisfaction_trend(data: DataFrame) -> DataFrame:
    """Fit a least-squares regression of satisfaction on session count per performance band."""
    y, x = "avg_satisfaction", "total_sessions"
    x_varies = F.min(x) < F.max(x)
    y_is_constant = F.min(y) == F.max(y)
    return (
        therapist_scorecard(data)
        .dropna(subset="performance_band")
        .groupBy("performance_band")
        .agg(
            M.rows().alias("therapists"),
            F.when(
                x_varies, F.when(y_is_constant, 0.0).otherwise(F.regr_slope(y, x))
            ).alias("slope"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(
                x_varies, F.when(y_is_constant, 1.0).otherwise(F.regr_r2(y, x))
            ).alias("r_squared"),
        )
    )


def top_crisis_therapists(data: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` therapists by number of crisis and emergency sessions."""
    sort_order = [F.desc("crisis_sessions"), F.asc("therapist_name")]
    return (
        therapist_scorecard(data)
        .select("therapist_name", "crisis_sessions")
        .orderBy(sort_order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
        .withColumn("is_top", F.col("place") == 1)
    )


def therapist_utilization(data: DataFrame) -> DataFrame:
    """Compute weekly and rolling four-week utilization (attended / booked minutes) per therapist.

    The window runs over weekly totals, so its size does not depend on a therapist's volume.
    """
    duration_col = "session_duration_mins"
    weekly_totals = (
        data.dropna(subset="therapist_id")
        .groupBy(
            "therapist_id", dates.week_start("appointment_date").alias("week_start")
        )
        .agg(
            M.rows().alias("sessions"),
            M.sum_or_zero(duration_col).alias("booked_minutes"),
            M.sum_or_zero(duration_col, where=F.col("attended")).alias(
                "attended_minutes"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("therapist_id")
        .orderBy("day")
        .rangeBetween(-7 * (TREND_WEEKS - 1), Window.currentRow)
    )
    attended_4w = F.sum("attended_minutes").over(rolling_window)
    booked_4w = F.sum("booked_minutes").over(rolling_window)
    return weekly_totals.withColumn("day", F.unix_date("week_start")).select(
        *weekly_totals.columns,
        F.try_divide("attended_minutes", "booked_minutes").alias("utilization"),
        F.try_divide(attended_4w, booked_4w).alias("utilization_4w"),
    )
