"""Patient history queries and approximate aggregates on the cleaned appointments."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import estimates, journeys
from tallyward.plans.reports import write_patient_sketches
from tallyward.queries.inputs import clinic_data
from tallyward.sources.storage import new_scratch_path


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in subsequent months for each monthly cohort of new patients."""
    return journeys.retention_cohorts(clinic_data(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's appointments into care episodes, splitting on gaps over 90 days."""
    return journeys.care_episodes(clinic_data(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per city by month, year and all time from persisted sketches."""
    sketches = write_patient_sketches(
        clinic_data(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return estimates.estimate_distinct_patients(sketches)


def approx_fee_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of fees and wait times per appointment type."""
    return estimates.fee_wait_percentiles(clinic_data(spark, data_dir))


def approx_active_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per department and day over a trailing 90-day window."""
    return estimates.estimate_active_caseload(clinic_data(spark, data_dir))
