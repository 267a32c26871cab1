"""Queries for billed fees, collected revenue and revenue leakage on the cleaned appointments."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import finance
from tallyward.queries.inputs import clinic_data


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue, leakage, total billed, collection rate and mean fee."""
    return finance.financial_kpis(clinic_data(spark, data_dir))


def monthly_fees_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fees by calendar month and payment status."""
    return finance.monthly_fees_by_status(clinic_data(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-step waterfall from billed fees to collected revenue."""
    return finance.revenue_waterfall(clinic_data(spark, data_dir))


def payment_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment status's share of the billed amount."""
    return finance.payment_status_distribution(clinic_data(spark, data_dir))


def leakage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments with pending or waived fees by amount."""
    return finance.leakage_by_department(clinic_data(spark, data_dir))


def financial_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot fees by department and payment status, with totals."""
    return finance.financial_pivot(clinic_data(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's collected revenue with the weekly average."""
    return finance.weekly_revenue(clinic_data(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly collected revenue with a running total."""
    return finance.cumulative_monthly_revenue(clinic_data(spark, data_dir))
