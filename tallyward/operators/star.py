"""Analytical queries that run directly on the star schema tables.

Wherever a join key can be skewed, each side is pre-aggregated to counts and sums per key.
Duplicate keys are then handled by multiplying those aggregates, which avoids join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.operators.joins import skew_safe_join
from tallyward.operators.totals import grand_total

_CLINICIAN_COLUMNS = ("clinician_id", "clinician_name", "specialization")


def filter_completed(appointments: DataFrame) -> DataFrame:
    """Return only completed appointments."""
    return appointments.filter(F.col("appointment_status") == M.COMPLETED)


def get_treatments(clinicians: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return completed appointments with non-null ids and a clinician in ``clinicians``."""
    sessions = filter_completed(appointments).select(
        "appointment_id", "patient_id", "clinician_id"
    )
    clinician_ids = clinicians.select("clinician_id")
    return skew_safe_join(sessions.dropna(), clinician_ids, "clinician_id", "left_semi")


def _aggregate_invoices(billing: DataFrame, key: str) -> DataFrame:
    return billing.groupBy(key).agg(
        *M.alias_columns(invoices=M.rows(), invoiced=F.sum("final_amount"))
    )


def monthly_billing(billing: DataFrame) -> DataFrame:
    """Return the invoiced amount and invoice count per month, newest first."""
    return (
        billing.groupBy(F.trunc("invoice_date", "month").alias("month"))
        .agg(
            *M.alias_columns(
                total_revenue=F.sum("final_amount"), total_invoices=M.rows()
            )
        )
        .withColumn("month", dates.year_month("month"))
        .orderBy(F.desc("month"))
    )


def clinician_productivity(
    clinicians: DataFrame, appointments: DataFrame, billing: DataFrame
) -> DataFrame:
    """Aggregate billed, completed sessions and revenue per clinician id, highest revenue first."""
    row_count = F.col("count")
    clinician_totals = (
        filter_completed(appointments)
        .groupBy("appointment_id", "clinician_id")
        .count()
        .join(_aggregate_invoices(billing, "appointment_id"), "appointment_id")
        .groupBy("clinician_id")
        .agg(
            F.sum(row_count * F.col("invoices")).alias("total_sessions"),
            F.sum(row_count * F.col("invoiced"))
            .cast(schemas.MONEY_TOTAL)
            .alias("total_revenue_generated"),
        )
    )
    return (
        clinicians.select(*_CLINICIAN_COLUMNS)
        .join(clinician_totals, "clinician_id")
        .orderBy(F.desc("total_revenue_generated"), "clinician_id")
    )


def revenue_by_gender(patients: DataFrame, billing: DataFrame) -> DataFrame:
    """Return invoiced revenue per gender, with mean patient age weighted by invoice count."""
    patient_totals = patients.groupBy("patient_id", "gender").agg(
        *M.alias_columns(
            copies=M.rows(), ages=F.count("age"), age_sum=F.sum("age").cast("double")
        )
    )
    invoice_count = F.col("invoices")
    mean_age = F.try_divide(
        F.sum(F.col("age_sum") * invoice_count), F.sum(F.col("ages") * invoice_count)
    )
    revenue = F.sum(F.col("copies") * F.col("invoiced")).cast(schemas.MONEY_TOTAL)
    return (
        patient_totals.join(_aggregate_invoices(billing, "patient_id"), "patient_id")
        .groupBy("gender")
        .agg(*M.alias_columns(average_age=mean_age, total_revenue=revenue))
    )


def status_distribution(appointments: DataFrame) -> DataFrame:
    """Return the count and percentage of appointments in each status."""
    status_counts = appointments.groupBy("appointment_status").agg(
        M.rows().alias("appointment_count")
    )
    percentage = M.percent(
        F.col("appointment_count"), grand_total(status_counts, "appointment_count")
    )
    return status_counts.withColumn("percentage", F.round(percentage, 2))


def session_type_demand(appointments: DataFrame) -> DataFrame:
    """Count appointments per session type, most frequent first."""
    type_counts = appointments.groupBy("session_type").agg(M.rows().alias("frequency"))
    return type_counts.orderBy(F.desc("frequency"), "session_type")


def _aggregate_patient_ratings(feedback: DataFrame) -> DataFrame:
    return (
        feedback.distinct()
        .groupBy("patient_id")
        .agg(
            F.avg(M.valid_rating("satisfaction_score")).alias("avg_satisfaction"),
            F.avg(M.valid_rating("improvement_index")).alias("avg_improvement"),
        )
    )


def patient_summary(
    patients: DataFrame,
    appointments: DataFrame,
    billing: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """Summarize appointments, invoices and ratings in one row per registered patient.

    Each input is deduplicated before aggregation.
    """
    status = F.col("appointment_status")
    appointment_stats = (
        appointments.select("appointment_id", "patient_id", "appointment_date", status)
        .distinct()
        .groupBy("patient_id")
        .agg(
            M.rows().alias("appointments"),
            F.count_if(status == M.COMPLETED).alias("completed"),
            F.count_if(status == M.NO_SHOW).alias("no_shows"),
            F.min("appointment_date").alias("first_date"),
            F.max("appointment_date").alias("last_date"),
        )
    )
    billing_totals = (
        billing.select("invoice_id", "patient_id", "final_amount", "payment_status")
        .distinct()
        .groupBy("patient_id")
        .agg(
            M.sum_or_zero("final_amount").alias("invoiced"),
            M.sum_or_zero(
                "final_amount", where=F.col("payment_status") == M.PENDING
            ).alias("pending"),
        )
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(appointment_stats, "patient_id", "left")
        .join(billing_totals, "patient_id", "left")
        .join(_aggregate_patient_ratings(feedback), "patient_id", "left")
        .fillna(0, ["appointments", "completed", "no_shows", "invoiced", "pending"])
    )


def clinician_outcomes(
    clinicians: DataFrame, appointments: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Average patient ratings per clinician.

    Each patient is attributed to the clinician who treated them most often.
    """
    primary_clinicians = (
        get_treatments(clinicians, appointments)
        .distinct()
        .groupBy("patient_id", "clinician_id")
        .count()
        .groupBy("patient_id")
        .agg(M.top_by_score("clinician_id", "count")["name"].alias("clinician_id"))
    )
    panel_stats = (
        primary_clinicians.join(
            _aggregate_patient_ratings(feedback), "patient_id", "left"
        )
        .groupBy("clinician_id")
        .agg(
            M.rows().alias("panel_patients"),
            F.count("avg_satisfaction").alias("rated_patients"),
            F.avg("avg_satisfaction").alias("avg_satisfaction"),
            F.avg("avg_improvement").alias("avg_improvement"),
        )
    )
    return (
        clinicians.select(*_CLINICIAN_COLUMNS)
        .join(panel_stats, "clinician_id", "left")
        .fillna(0, ["panel_patients", "rated_patients"])
    )
