"""The ten standard report queries over the cleaned appointments.

These follow SQL null semantics: a null grouping key forms its own group, and a sum over no values
is null. The workbook and dashboard tables exclude null keys instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import bands, dates
from tallyward.functions import measures as M
from tallyward.operators.totals import grand_total

REPORT_YEAR = 2024
SINGLE_VISIT_LABEL = "Single Visit (Dropout Risk)"
RETURNING_PATIENT_LABEL = "Returning Patient (2+ Visits)"


def department_performance(data: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return appointment count and revenue per department for one year, highest revenue first."""
    return (
        data.filter(F.col("year") == year)
        .groupBy(F.col("department").alias("department_name"))
        .agg(
            *M.alias_columns(
                total_appointments=M.booked_count(), total_revenue=F.sum("revenue")
            )
        )
        .orderBy(F.desc("total_revenue"), "department_name")
    )


def monthly_appointments(data: DataFrame) -> DataFrame:
    """Count appointments per month in date order, omitting months without any."""
    month = F.col("appt_month")
    return (
        data.groupBy(
            *M.alias_columns(appt_year=F.col("year"), appt_month=F.col("month_num"))
        )
        .agg(*M.alias_columns(total_appointments=M.booked_count(), row_count=M.rows()))
        .select(
            "appt_year",
            month,
            dates.month_name(month).alias("month_name"),
            dates.month_abbreviation(month).alias("month_abbr"),
            "total_appointments",
            "row_count",
        )
        .orderBy("appt_year", month)
    )


def top_therapists(data: DataFrame, min_sessions: int = 50, k: int = 3) -> DataFrame:
    """Return the ``k`` best-rated therapist-department pairs with enough attended sessions."""
    return (
        data.filter("attended")
        .groupBy(F.col("therapist_name").alias("therapist"), "department")
        .agg(
            *M.alias_columns(
                avg_satisfaction=F.round(M.mean_satisfaction(), 2),
                total_sessions=M.booked_count(),
            )
        )
        .filter(F.col("total_sessions") >= min_sessions)
        .orderBy(F.desc_nulls_last("avg_satisfaction"), "therapist", "department")
        .limit(k)
    )


def attendance_by_city_type(data: DataFrame) -> DataFrame:
    """Count booked and attended appointments for each city and appointment type."""
    return (
        data.groupBy("city", F.col("appointment_type").alias("appt_type"))
        .agg(
            M.booked_count().alias("total_booked"),
            M.attended().alias("total_attended"),
            M.attended_pct_of_booked().alias("attendance_rate_pct"),
        )
        .orderBy("city", F.desc("attendance_rate_pct"), "appt_type")
    )


def patient_retention(data: DataFrame) -> DataFrame:
    """Count single-visit and returning patients, with each group's percentage of the total."""
    visit_counts = data.dropna(subset="patient_id").groupBy("patient_id").count()
    category = F.when(F.col("count") == 1, SINGLE_VISIT_LABEL).otherwise(
        RETURNING_PATIENT_LABEL
    )
    category_counts = visit_counts.groupBy(category.alias("retention_category")).agg(
        M.rows().alias("total_patients")
    )
    share = M.percent(
        F.col("total_patients"), grand_total(category_counts, "total_patients")
    )
    return category_counts.withColumn("pct_of_total_base", F.round(share, 2))


def revenue_leakage(data: DataFrame) -> DataFrame:
    """Sum pending and waived fees per department, largest total leakage first."""
    return (
        data.groupBy("department")
        .agg(
            M.total_fees(M.PENDING).alias("total_pending_inr"),
            M.total_fees(M.WAIVED).alias("total_waived_inr"),
            M.total_fees(*M.UNCOLLECTED_STATUSES).alias("total_leakage_inr"),
        )
        .orderBy(F.desc("total_leakage_inr"), "department")
    )


def weekend_vs_weekday(data: DataFrame) -> DataFrame:
    """Compare volume, fees, revenue and attendance between weekend and weekday appointments."""
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return data.groupBy(day_type.alias("day_type")).agg(
        M.booked_count().alias("total_appointments"),
        F.round(F.avg("session_fee"), 2).alias("avg_session_fee"),
        F.sum("revenue").alias("total_revenue"),
        M.attended_pct_of_booked().alias("attendance_rate_pct"),
    )


def wait_time_distribution(data: DataFrame) -> DataFrame:
    """Count booked appointments per wait time bucket, with each count as a percentage of all rows."""
    bucket = bands.wait_bucket(F.col("wait_time_days")).alias("wait_time_bucket")
    bucket_counts = data.groupBy(bucket).agg(
        *M.alias_columns(patient_count=M.booked_count(), row_count=M.rows())
    )
    # There are only three buckets, so collect them into one row with their total, then explode.
    buckets_with_total = bucket_counts.agg(
        F.collect_list(F.struct("wait_time_bucket", "patient_count")).alias("buckets"),
        F.sum("row_count").alias("all_rows"),
    )
    share = F.round(M.percent(F.col("patient_count"), F.col("all_rows")), 2)
    return buckets_with_total.select(F.inline("buckets"), "all_rows").select(
        "wait_time_bucket", "patient_count", share.alias("pct_of_total")
    )


def crisis_seasonality(data: DataFrame) -> DataFrame:
    """Count crisis interventions per calendar month, aggregated across all years."""
    return (
        data.filter(F.col("appointment_type") == bands.CRISIS_TYPE)
        .groupBy(
            *M.alias_columns(
                appt_month_num=F.col("month_num"), month_name=F.col("month")
            )
        )
        .agg(M.booked_count().alias("total_crisis_sessions"))
        .orderBy("appt_month_num")
    )


def referral_effectiveness(data: DataFrame) -> DataFrame:
    """Return attendance per referral channel, highest attendance rate first."""
    return (
        data.groupBy(F.col("referral_source").alias("referral_channel"))
        .agg(
            M.booked_count().alias("total_referred"),
            M.attended().alias("attended_sessions"),
            M.attended_pct_of_booked().alias("attendance_rate_pct"),
        )
        .orderBy(F.desc("attendance_rate_pct"), "referral_channel")
    )
