"""The ten standard catalogue reports on the cleaned appointments."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import catalogue
from tallyward.operators.profiling import compute_control_totals
from tallyward.plans import exports, reports
from tallyward.plans.cleaning import write_cleaned
from tallyward.queries.inputs import clinic_data
from tallyward.sources.storage import new_scratch_path


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment count and revenue per department for 2024."""
    return catalogue.department_performance(clinic_data(spark, data_dir))


def monthly_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment volume per month."""
    return catalogue.monthly_appointments(clinic_data(spark, data_dir))


def top_therapists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated therapist-department pairs with at least 50 attended sessions."""
    return catalogue.top_therapists(clinic_data(spark, data_dir))


def attendance_by_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance by city and appointment type."""
    return catalogue.attendance_by_city_type(clinic_data(spark, data_dir))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of one-time versus returning patients."""
    return catalogue.patient_retention(clinic_data(spark, data_dir))


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending and waived fees per department."""
    return catalogue.revenue_leakage(clinic_data(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, fees, revenue and attendance between weekends and weekdays."""
    return catalogue.weekend_vs_weekday(clinic_data(spark, data_dir))


def wait_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by wait time bucket: short, standard or long."""
    return catalogue.wait_time_distribution(clinic_data(spark, data_dir))


def crisis_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crisis interventions per calendar month."""
    return catalogue.crisis_seasonality(clinic_data(spark, data_dir))


def referral_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance by referral source."""
    return catalogue.referral_effectiveness(clinic_data(spark, data_dir))


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports on the persisted cleaned table and return their control totals."""
    folder = new_scratch_path(spark, "catalogue")
    cleaned = write_cleaned(clinic_data(spark, data_dir), folder)
    return compute_control_totals(reports.write_catalogue_reports(cleaned, folder))


def sql_catalogue_on_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports on the CSV export and return their control totals."""
    folder = new_scratch_path(spark, "catalogue")
    exports.export_flat(clinic_data(spark, data_dir), folder)
    return compute_control_totals(exports.run_catalogue_on_export(spark, folder))
