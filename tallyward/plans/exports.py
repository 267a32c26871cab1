"""CSV exports for BI tools, and a job that runs the catalogue reports on the flat export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.operators.export import bi_flat_export, export_schema
from tallyward.operators.features import normalize_booleans
from tallyward.plans.reports import write_catalogue_reports
from tallyward.session import run_concurrently
from tallyward.sources.csv import read_export, write_csv
from tallyward.sources.storage import materialize
from tallyward.sources.tables import register_views

FLAT_EXPORT = "bi_flat_export"
STAR_EXPORT = "bi_star_export"


def export_flat(cleaned: DataFrame, folder: str) -> DataFrame:
    """Export the cleaned appointments as a flat CSV that BI tools can load directly."""
    return write_csv(bi_flat_export(cleaned), f"{folder}/{FLAT_EXPORT}")


def read_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flat CSV export using the export schema."""
    return read_export(
        spark, f"{folder}/{FLAT_EXPORT}", export_schema(schemas.CLINIC_DATA)
    )


def run_catalogue_on_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Run the catalogue reports on the flat export and register it as the ``clinic_data`` view.

    The CSV is materialized in a columnar format to avoid reparsing it for each of the ten reports.
    """
    normalized = normalize_booleans(read_flat_export(spark, folder))
    df = materialize(
        normalized.withColumn("appointment_date", F.to_date("appointment_date"))
    )
    register_views({"clinic_data": df})
    return write_catalogue_reports(df, folder)


def export_star(
    master: DataFrame,
    patients: DataFrame,
    clinicians: DataFrame,
    feedback: DataFrame,
    folder: str,
) -> dict[str, DataFrame]:
    """Export the master table, both dimensions and the feedback fact table to separate CSV folders."""
    tables = {
        "powerbi_master_data": master,
        "dim_patients": patients,
        "dim_clinicians": clinicians,
        "fact_feedback": feedback,
    }
    export_tasks = [
        partial(write_csv, df, f"{folder}/{STAR_EXPORT}/{name}")
        for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(master.sparkSession, export_tasks), strict=True)
    )
