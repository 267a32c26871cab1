"""Approximate metrics computed from fixed-size sketches, which avoid shuffling patient IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.functions import measures as M

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _patient_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_PRECISION).alias(
        "patient_sketch"
    )


def monthly_patient_sketches(df: DataFrame) -> DataFrame:
    """Return the appointment count and a mergeable HLL sketch of patients per city and month."""
    return (
        df.dropna(subset=["patient_id", "city"])
        .groupBy("city", F.trunc("appointment_date", "month").alias("month_start"))
        .agg(M.rows().alias("appointments"), _patient_sketch())
    )


def estimate_distinct_patients(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct patients per city by month, year and 'All'."""
    month = dates.year_month("month_start")
    periods = F.array(month, F.substring(month, 1, 4), F.lit("All"))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("appointments").alias("appointments"),
            F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias(
                "patients_estimate"
            ),
        )
    )


def fee_wait_percentiles(df: DataFrame) -> DataFrame:
    """Return count, min, max and approximate percentiles of fees and waits per appointment type."""
    quantiles = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        df.unpivot(
            "appointment_type", ["session_fee", "wait_time_days"], "measure", "value"
        )
        .dropna()
        .groupBy("appointment_type", "measure")
        .agg(
            *M.alias_columns(
                value_count=M.rows(), min_value=F.min("value"), max_value=F.max("value")
            ),
            *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def estimate_active_caseload(df: DataFrame, window_days: int = 90) -> DataFrame:
    """Return daily visits per department and the estimated distinct patients in a trailing window.

    Visits are pre-aggregated into daily sketches, so the window only has to merge those.
    """
    daily_df = (
        df.filter("attended")
        .dropna(subset=["patient_id", "department"])
        .groupBy("department", "appointment_date")
        .agg(M.rows().alias("visits"), _patient_sketch())
    )
    trailing_window = (
        Window.partitionBy("department")
        .orderBy(F.unix_date("appointment_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    active_patients = F.hll_sketch_estimate(
        F.hll_union_agg("patient_sketch").over(trailing_window)
    )
    return daily_df.select(
        "department",
        "appointment_date",
        "visits",
        active_patients.alias("active_patients"),
    )
