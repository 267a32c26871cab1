"""Queries for the management workbook, its individual sheets and the insight report."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import workbook
from tallyward.operators.profiling import compute_control_totals
from tallyward.plans import reports
from tallyward.plans.cleaning import write_cleaned
from tallyward.queries.inputs import clinic_data
from tallyward.sources.storage import new_scratch_path

REPORT_YEARS = (2023, 2024)


def management_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and all nine sheets, and return the sheets' control totals."""
    output_dir = new_scratch_path(spark, "workbook")
    write_cleaned(clinic_data(spark, data_dir), output_dir)
    return compute_control_totals(
        reports.management_workbook(spark, output_dir, REPORT_YEARS)
    )


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and the metrics used in the insight report."""
    output_dir = new_scratch_path(spark, "insights")
    write_cleaned(clinic_data(spark, data_dir), output_dir)
    return reports.insight_report(spark, output_dir)


def insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insight report metrics without writing any output."""
    return workbook.insight_facts(clinic_data(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven headline KPIs."""
    return workbook.executive_summary(clinic_data(spark, data_dir))


def best_rated_therapist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the therapist with the highest mean satisfaction score."""
    return workbook.best_rated_therapist(clinic_data(spark, data_dir))


def monthly_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly metrics by year for 2023 and 2024, with a grand total."""
    return workbook.monthly_trend_pivot(clinic_data(spark, data_dir), REPORT_YEARS)


def monthly_attendance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all months, flagging those with an attendance rate below 80%."""
    return workbook.monthly_attendance_alerts(clinic_data(spark, data_dir))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, attendance, satisfaction, revenue and wait time by department."""
    return workbook.department_scorecard(clinic_data(spark, data_dir))


def therapist_department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance metrics by therapist and department."""
    return workbook.therapist_department_scorecard(clinic_data(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointments and revenue by city."""
    return workbook.city_summary(clinic_data(spark, data_dir))


def referral_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral source's share of appointments."""
    return workbook.referral_share(clinic_data(spark, data_dir))


def therapist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of therapist IDs and names."""
    return workbook.therapist_directory(clinic_data(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format department metrics as display strings, using Indian digit grouping for rupees."""
    return workbook.format_department_report(clinic_data(spark, data_dir))
