"""Clean the raw appointments once and persist the table that all flat reports read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.errors import StorageError, UnreadableDateError
from tallyward.operators.cleaning import clean_appointments, unreadable_dates
from tallyward.session import run_concurrently
from tallyward.sources.csv import write_csv
from tallyward.sources.storage import exists
from tallyward.sources.tables import read_output_table, require_columns, write_table

CLEANED_TABLE = "clean_appointments"
CLEANED_CSV = "clean_appointments_csv"
DATE_QUARANTINE_TABLE = "unreadable_dates"
DELIVERIES_FOLDER = "deliveries"


def _require_no_deliveries(spark: SparkSession, folder: str) -> None:
    if exists(spark, f"{folder}/{DELIVERIES_FOLDER}/log/*"):
        raise StorageError(
            f"The cleaned table in {folder} is kept by deliveries, and replacing it would lose "
            "them; add these rows as a delivery or use another folder"
        )


def write_cleaned(cleaned: DataFrame, folder: str) -> DataFrame:
    """Overwrite the cleaned table, partitioned by year, and return the persisted table."""
    _require_no_deliveries(cleaned.sparkSession, folder)
    return write_table(cleaned, f"{folder}/{CLEANED_TABLE}", partition_by=["year"])


def load_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned table from ``folder``."""
    return read_output_table(spark, f"{folder}/{CLEANED_TABLE}", schemas.CLINIC_DATA)


def run_cleaning(
    raw: DataFrame,
    folder: str,
    strict: bool = False,
    name_order: Sequence[str] = (),
    with_csv: bool = True,
) -> DataFrame:
    """Write the cleaned table and its CSV copy, and quarantine rows without a parseable date.

    In ``strict`` mode, such rows fail the job before the existing cleaned table is overwritten.
    """
    require_columns(raw.columns, schemas.RAW_COLUMNS, "The appointment table")
    _require_no_deliveries(raw.sparkSession, folder)
    quarantine_path = f"{folder}/{DATE_QUARANTINE_TABLE}"

    def write_quarantine() -> DataFrame:
        return write_table(unreadable_dates(raw), quarantine_path)

    def clean_and_write() -> DataFrame:
        cleaned = write_cleaned(clean_appointments(raw, name_order=name_order), folder)
        if with_csv:
            write_csv(cleaned, f"{folder}/{CLEANED_CSV}")
        return cleaned

    if not strict:
        return run_concurrently(raw.sparkSession, [clean_and_write, write_quarantine])[
            0
        ]
    if invalid_count := write_quarantine().count():
        raise UnreadableDateError(
            f"{invalid_count} rows have no readable date; see {quarantine_path}"
        )
    return clean_and_write()
