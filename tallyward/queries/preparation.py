"""Queries that ingest, clean, audit and export raw appointments and uploaded files."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators import cleaning, defects, intake, profiling, quality
from tallyward.plans import exports
from tallyward.plans.cleaning import run_cleaning
from tallyward.plans.incremental import IncrementalCleaner
from tallyward.plans.intake import ingest_uploads
from tallyward.plans.refresh import RefreshPipeline
from tallyward.queries.inputs import clinic_data
from tallyward.queries.workbook import REPORT_YEARS
from tallyward.sources.storage import materialize, new_scratch_path
from tallyward.sources.tables import read_table, read_tables

SECOND_DELIVERY_START = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)


def ingest_appointment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid uploaded rows, quarantine the rest and return the accepted rows."""
    lines = read_table(spark, data_dir, "clinic_csv_lines")
    return ingest_uploads(lines, new_scratch_path(spark, "intake")).accepted


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected lines and defects per uploaded file to help trace bad sources."""
    return intake.summarize_file_quality(
        read_table(spark, data_dir, "clinic_csv_lines")
    )


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, filter and deduplicate the raw appointments, and write the result."""
    return run_cleaning(
        read_table(spark, data_dir, "clinic_raw"), new_scratch_path(spark, "cleaning")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each cleaning rule."""
    return cleaning.cleaning_audit(read_table(spark, data_dir, "clinic_raw"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data types and missing values in the appointments before and after cleaning."""
    raw_df = read_table(spark, data_dir, "clinic_raw")
    tables = {"clinic_raw": raw_df, "clinic_data": cleaning.clean_appointments(raw_df)}
    return profiling.table_profile(tables)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered labels that differ from the usual spelling only in case or whitespace."""
    return quality.label_variants(read_table(spark, data_dir, "clinic_raw"))


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw appointments whose fee exceeds five times the median for their appointment type."""
    return quality.fee_outliers(read_table(spark, data_dir, "clinic_raw"))


def therapist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find therapist IDs with multiple names, and names shared by multiple IDs."""
    return quality.therapist_name_conflicts(read_table(spark, data_dir, "clinic_raw"))


def bi_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned appointments as CSV for a BI tool and return the rows read back."""
    return exports.export_flat(
        clinic_data(spark, data_dir), new_scratch_path(spark, "export")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from uploads to reports and return control totals for the twelve tables."""
    pipeline = RefreshPipeline(
        spark, new_scratch_path(spark, "refresh"), years=REPORT_YEARS
    )
    pipeline.from_lines(read_table(spark, data_dir, "clinic_csv_lines"))
    return profiling.compute_control_totals(pipeline.tables())


def incremental_clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the historical data, then merge in the uploads as two batches split at mid-2024."""
    raw_df, lines = read_tables(spark, data_dir, "clinic_raw", "clinic_csv_lines")
    accepted_df = materialize(
        intake.validate_uploads(lines).filter(F.col("reason").isNull())
    )
    is_early = F.col("received_at") < SECOND_DELIVERY_START
    cleaner = IncrementalCleaner(spark, new_scratch_path(spark, "incremental"))
    cleaner.apply("history", raw_df)
    cleaner.apply("early-uploads", accepted_df.filter(is_early))
    cleaner.apply("late-uploads", accepted_df.filter(~is_early))
    return cleaner.read()


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into five columns of the cleaned appointments at the default rates."""
    return defects.inject_defects(clinic_data(spark, data_dir))


def append_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append duplicates to the cleaned appointments so that they make up 5% of the result."""
    return defects.append_duplicates(clinic_data(spark, data_dir))
