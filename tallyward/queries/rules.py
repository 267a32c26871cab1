"""Queries that apply each cleaning rule or derived column in isolation to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import cleaning, features
from tallyward.queries.inputs import clinic_data
from tallyward.sources.tables import read_table


def _read_raw_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nan_to_null(read_table(spark, data_dir, "clinic_raw"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw appointment dates and drop rows without a parseable date."""
    return cleaning.normalize_dates(read_table(spark, data_dir, "clinic_raw"))


def impute_negative_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative fees in the raw appointments with the median for their appointment type."""
    return cleaning.impute_negative_fees(read_table(spark, data_dir, "clinic_raw"))


def drop_invalid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw appointments whose patient age is in the valid range or null."""
    return cleaning.drop_invalid_ages(read_table(spark, data_dir, "clinic_raw"))


def fill_names_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing therapist names in the raw appointments by therapist ID."""
    return cleaning.fill_names_by_id(read_table(spark, data_dir, "clinic_raw"))


def null_unattended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the satisfaction score to null for raw appointments that were not attended."""
    return cleaning.null_unattended_scores(read_table(spark, data_dir, "clinic_raw"))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows in the raw appointments."""
    return cleaning.drop_exact_duplicates(_read_raw_without_nan(spark, data_dir))


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month, year and quarter columns to the appointments with parsed dates."""
    return features.add_calendar(normalize_dates(spark, data_dir))


def add_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the patient's age group to the raw appointments."""
    return features.add_age_group(read_table(spark, data_dir, "clinic_raw"))


def add_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add collected revenue to the raw appointments."""
    return features.add_revenue(_read_raw_without_nan(spark, data_dir))


def add_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a weekend (Saturday or Sunday) flag to the appointments with parsed dates."""
    return features.add_weekend_flag(normalize_dates(spark, data_dir))


def add_dashboard_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add abbreviated month, weekday and ISO week columns to the appointments with parsed dates."""
    return features.add_dashboard_calendar(normalize_dates(spark, data_dir))


def add_crisis_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw appointments whose type mentions a crisis or emergency."""
    return features.add_crisis_flag(read_table(spark, data_dir, "clinic_raw"))


def report_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the cleaned appointments' satisfaction scores into the workbook bands."""
    return features.report_band(clinic_data(spark, data_dir), "satisfaction_score")


def dashboard_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the cleaned appointments' satisfaction scores into the dashboard bands."""
    return features.dashboard_band(clinic_data(spark, data_dir), "satisfaction_score")
