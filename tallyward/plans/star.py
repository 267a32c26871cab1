"""Star schema jobs: persist the master table and write the reports built on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.operators import master as sheets
from tallyward.operators.integrity import find_key_violations
from tallyward.operators.profiling import profile_loaded_tables
from tallyward.plans.exports import export_star
from tallyward.plans.reports import write_report_pack
from tallyward.session import run_concurrently
from tallyward.sources.extracts import load_star_tables
from tallyward.sources.tables import read_output_table, get_table_path, write_table

MASTER_TABLE = "master"
WORKBOOK_FOLDER = "star_workbook"
INSIGHT_TABLE = "star_insight_report"


def write_master(master: DataFrame, folder: str) -> DataFrame:
    """Overwrite the master table and return the persisted table."""
    return write_table(master, f"{folder}/{MASTER_TABLE}")


def load_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read the master table from ``folder``."""
    return read_output_table(spark, f"{folder}/{MASTER_TABLE}", schemas.MASTER)


def star_workbook(feedback: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four workbook sheets from the persisted master table and return them by title."""
    pack = {
        "executive_summary": partial(sheets.star_summary, feedback=feedback),
        "monthly_metrics": sheets.star_monthly_revenue,
        "clinician_performance": sheets.clinician_performance,
        "patient_demographics": sheets.patients_by_gender,
    }
    master = load_master(feedback.sparkSession, folder)
    outputs = write_report_pack(master, pack, f"{folder}/{WORKBOOK_FOLDER}")
    return {name.replace("_", " ").title(): sheet for name, sheet in outputs.items()}


def star_insight_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema insight report metrics from the persisted master table."""
    metrics = sheets.star_insight_facts(load_master(spark, folder))
    return write_table(metrics, f"{folder}/{INSIGHT_TABLE}")


def refresh_star_schema(
    spark: SparkSession, extracts_dir: str, folder: str
) -> DataFrame:
    """Load the five CSV extracts and write the quality checks, master table, exports and both reports.

    The extracts are converted to Parquet first, so each CSV is parsed once and ``folder`` can
    serve as the input directory for the star schema queries. Returns the key violations report.
    """
    extracts = load_star_tables(spark, extracts_dir)
    write_tasks = [
        partial(write_table, df, get_table_path(folder, name))
        for name, df in extracts.items()
    ]
    tables = dict(zip(extracts, run_concurrently(spark, write_tasks), strict=True))
    patients = tables["patients"]
    clinicians = tables["clinicians"]
    feedback = tables["feedback"]
    master = write_master(
        sheets.build_master(
            tables["appointments"], patients, clinicians, tables["billing"]
        ),
        folder,
    )
    violations, *_ = run_concurrently(
        spark,
        [
            partial(
                write_table, find_key_violations(tables), f"{folder}/key_violations"
            ),
            partial(
                write_table, profile_loaded_tables(tables), f"{folder}/load_report"
            ),
            partial(export_star, master, patients, clinicians, feedback, folder),
            partial(star_workbook, feedback, folder),
            partial(star_insight_report, spark, folder),
        ],
    )
    return violations
