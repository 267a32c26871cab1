"""Queries that fit models. Predictive models are scored on a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.models import forecast, ratings, risk, segments, themes
from tallyward.queries.inputs import clinic_data
from tallyward.sources.tables import read_table, read_tables


def adjusted_therapist_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return therapist ratings adjusted for patient rating bias and small sample sizes."""
    return ratings.adjusted_therapist_ratings(clinic_data(spark, data_dir))


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the no-show probability of each appointment from July 2024 onward."""
    tables = read_tables(spark, data_dir, "appointments", "patients", "clinicians")
    return risk.predict_no_show_risk(*tables, cutoff=date(2024, 7, 1))


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dropout probability of each patient who started in April 2024 or later."""
    return risk.predict_dropout_risk(
        clinic_data(spark, data_dir),
        learn_before=date(2024, 1, 1),
        score_from=date(2024, 4, 1),
        known_through=date(2024, 9, 30),
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly appointments per department for Q4 2024."""
    return forecast.forecast_demand(
        clinic_data(spark, data_dir), start=date(2024, 9, 30)
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by frequency, attendance, payment and recency."""
    return segments.segment_patients(clinic_data(spark, data_dir))


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from patient comments and show which are associated with low satisfaction."""
    return themes.extract_feedback_themes(read_table(spark, data_dir, "feedback"))
