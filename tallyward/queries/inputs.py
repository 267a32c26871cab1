"""Derived tables shared as inputs by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.cleaning import clean_appointments
from tallyward.operators.master import build_master
from tallyward.sources.tables import read_table, read_tables

MASTER_SOURCES = ("appointments", "patients", "clinicians", "billing")


def clinic_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``clinic_raw`` and return the cleaned appointments."""
    return clean_appointments(read_table(spark, data_dir, "clinic_raw"))


def build_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from the star schema tables."""
    return build_master(*read_tables(spark, data_dir, *MASTER_SOURCES))
