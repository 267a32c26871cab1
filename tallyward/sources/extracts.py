"""Readers for the CSV extracts of the five star schema tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.session import run_concurrently
from tallyward.sources.csv import read_csv
from tallyward.sources.tables import register_views

# Column headers used by legacy extracts, in the same order as each table's schema.
LEGACY_HEADERS = {
    "patients": "PatientID Name Age Gender Location InsuranceType AdmissionDate",
    "clinicians": "ClinicianID Name Specialization Qualification Experience_Yrs HireDate",
    "appointments": "AppointmentID PatientID ClinicianID Date Duration_Min Status SessionType",
    "billing": "InvoiceID AppointmentID PatientID Amount Discount Final_Amount "
    "PaymentStatus PaymentMode Date",
    "feedback": "PatientID SatisfactionScore ImprovementIndex Comments",
}


def get_extract_path(folder: str, name: str) -> str:
    """Return the path of a table's extract, either a CSV file or a directory of CSV files."""
    return f"{folder}/{name}.csv"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract with its declared schema, accepting current or legacy headers."""
    schema = schemas.STAR_TABLES[name]
    aliases = dict(zip(LEGACY_HEADERS[name].split(), schema.names, strict=True))
    return read_csv(
        spark, get_extract_path(folder, name), schema, header_aliases=aliases
    )


def load_star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all five extracts and register them as temporary views under their table names."""
    read_actions = [
        partial(read_extract, spark, folder, name) for name in schemas.STAR_TABLES
    ]
    tables = dict(
        zip(schemas.STAR_TABLES, run_concurrently(spark, read_actions), strict=True)
    )
    register_views(tables)
    return tables
