"""Patient history analysis on the flat table: retention cohorts and episodes of care.

The shared walk-in patient record is a hot key that can account for a large share of all rows.
Every window below therefore runs over rows pre-aggregated by calendar period, which bounds the
window partition size regardless of a patient's appointment volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.functions import measures as M

# Outcome codes in ascending precedence for same-day appointments: unknown < missed < attended.
_UNKNOWN, _MISSED, _CAME = range(3)
_NUM_OUTCOMES = 3


def retention_cohorts(data: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first appointment."""
    cohort_activity = (
        data.dropna(subset="patient_id")
        .select("patient_id", F.trunc("appointment_date", "month").alias("period"))
        .distinct()
        .withColumn("cohort", F.min("period").over(Window.partitionBy("patient_id")))
        .groupBy("cohort", "period")
        .agg(M.rows().alias("active_patients"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        dates.year_month("cohort").alias("cohort_month"),
        F.months_between("period", "cohort").cast("int").alias("months_since"),
        "active_patients",
        cohort_size.alias("cohort_size"),
        (F.col("active_patients") / cohort_size).alias("retention_rate"),
    )


def care_episodes(data: DataFrame, gap_days: int = 90) -> DataFrame:
    """Sessionize each patient's appointments into episodes, splitting on gaps over ``gap_days``.

    Dates are bucketed into blocks of ``gap_days + 1`` days, so an episode boundary never falls
    between two appointments in the same block. A therapist is counted only in the first block
    of an episode in which they see the patient, which gives a distinct therapist count without
    joining episodes back to appointments.
    """
    epoch_day = F.unix_date("appointment_date")
    outcome = (
        F.when(F.col("attended"), _CAME)
        .when(~F.col("attended"), _MISSED)
        .otherwise(_UNKNOWN)
    )
    visits = data.dropna(subset="patient_id").select(
        "patient_id",
        "therapist_id",
        F.floor(epoch_day / (gap_days + 1)).alias("block"),
        F.col("appointment_date").alias("first_date"),
        F.col("appointment_date").alias("last_date"),
        F.lit(1).alias("appointments"),
        F.col("attended").cast("int").alias("attended_count"),
        "revenue",
        (epoch_day * _NUM_OUTCOMES + outcome).alias("closing"),
    )
    agg_exprs = M.alias_columns(
        first_date=F.min("first_date"),
        last_date=F.max("last_date"),
        appointments=M.sum_or_zero("appointments"),
        attended_count=M.sum_or_zero("attended_count"),
        revenue=M.revenue(),
        closing=F.max("closing"),
    )

    therapist_window = Window.partitionBy("patient_id", "therapist_id").orderBy("block")
    block_totals = (
        visits.groupBy("patient_id", "therapist_id", "block")
        .agg(*agg_exprs)
        .withColumn("seen_in_block", F.lag("block").over(therapist_window))
        .groupBy("patient_id", "block", "seen_in_block")
        .agg(*agg_exprs, F.count("therapist_id").alias("therapists"))
    )

    patient_window = Window.partitionBy("patient_id").orderBy(
        "first_date", "seen_in_block"
    )
    running_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_date = F.max("last_date").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(F.datediff("first_date", prev_date) > gap_days, F.lit(True))
    episode_blocks = block_totals.withColumn("is_start", is_start).withColumns(
        {
            "episode_no": F.count_if("is_start").over(running_window).cast("int"),
            "first_block": F.max(F.when(F.col("is_start"), F.col("block"))).over(
                running_window
            ),
        }
    )

    is_new_therapist = F.coalesce(
        F.col("seen_in_block") < F.col("first_block"), F.lit(True)
    )
    return (
        episode_blocks.groupBy("patient_id", "episode_no")
        .agg(
            *agg_exprs,
            M.sum_or_zero("therapists", where=is_new_therapist).alias("therapists")
        )
        .select(
            "patient_id",
            "episode_no",
            "first_date",
            "last_date",
            "appointments",
            "attended_count",
            "therapists",
            "revenue",
            (F.pmod("closing", F.lit(_NUM_OUTCOMES)) == _MISSED).alias(
                "ended_with_no_show"
            ),
        )
    )
