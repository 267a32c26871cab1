"""Queries on the star schema tables and the master table, including reports and exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import integrity, master, networks, star
from tallyward.operators.profiling import compute_export_totals
from tallyward.plans import exports
from tallyward.plans import star as jobs
from tallyward.queries.inputs import MASTER_SOURCES, build_master_data
from tallyward.sources import csv
from tallyward.sources.storage import new_scratch_path
from tallyward.sources.tables import read_table, read_tables


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign keys."""
    tables = read_tables(spark, data_dir, *MASTER_SOURCES)
    return integrity.find_key_violations(dict(zip(MASTER_SOURCES, tables, strict=True)))


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join appointments with patient, clinician and invoice details, and write the result."""
    return jobs.write_master(
        build_master_data(spark, data_dir), new_scratch_path(spark, "master")
    )


def add_master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add invoice details, month, year and revenue to the appointments."""
    joined_df = master.with_invoice_details(
        *read_tables(spark, data_dir, "appointments", "billing")
    )
    return master.add_master_features(joined_df)


def bi_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four CSV datasets for a BI tool and return control totals of the rows read back."""
    tables = read_tables(spark, data_dir, "patients", "clinicians", "feedback")
    output_dir = new_scratch_path(spark, "star-export")
    return compute_export_totals(
        exports.export_star(build_master_data(spark, data_dir), *tables, output_dir)
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feedback table, including free text, as CSV and return the rows read back."""
    return csv.write_csv(
        read_table(spark, data_dir, "feedback"), new_scratch_path(spark, "csv")
    )


def star_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table and the four workbook sheets, and return one row per cell."""
    output_dir = new_scratch_path(spark, "star-workbook")
    jobs.write_master(build_master_data(spark, data_dir), output_dir)
    feedback = read_table(spark, data_dir, "feedback")
    return master.unpivot_sheets(jobs.star_workbook(feedback, output_dir))


def star_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table and the metrics used in the star insight report."""
    output_dir = new_scratch_path(spark, "star-insights")
    jobs.write_master(build_master_data(spark, data_dir), output_dir)
    return jobs.star_insight_report(spark, output_dir)


def star_insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star insight report metrics without writing any output."""
    return master.star_insight_facts(build_master_data(spark, data_dir))


def star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patients, appointments, revenue, no-show rate and satisfaction in one row."""
    feedback = read_table(spark, data_dir, "feedback")
    return master.star_summary(build_master_data(spark, data_dir), feedback)


def star_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by appointment month."""
    return master.star_monthly_revenue(build_master_data(spark, data_dir))


def clinician_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions and revenue by clinician name."""
    return master.clinician_performance(build_master_data(spark, data_dir))


def patients_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients with an appointment, grouped by gender."""
    return master.patients_by_gender(build_master_data(spark, data_dir))


def clinician_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of billed, completed sessions per clinician."""
    tables = read_tables(spark, data_dir, "clinicians", "appointments", "billing")
    return star.clinician_productivity(*tables)


def revenue_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoiced revenue and invoice-weighted mean age per gender."""
    return star.revenue_by_gender(*read_tables(spark, data_dir, "patients", "billing"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of appointment statuses: completed, cancelled, no-show and other."""
    return star.status_distribution(read_table(spark, data_dir, "appointments"))


def session_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank session types by booking count."""
    return star.session_type_demand(read_table(spark, data_dir, "appointments"))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bookings, invoices and feedback in one row per patient."""
    tables = read_tables(
        spark, data_dir, "patients", "appointments", "billing", "feedback"
    )
    return star.patient_summary(*tables)


def clinician_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the satisfaction and improvement reported by each clinician's patients."""
    tables = read_tables(spark, data_dir, "clinicians", "appointments", "feedback")
    return star.clinician_outcomes(*tables)


def care_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clinicians linked by shared patients."""
    return networks.care_networks(
        *read_tables(spark, data_dir, "clinicians", "appointments")
    )
