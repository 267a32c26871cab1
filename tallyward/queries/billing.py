"""Queries for issuing, updating and reconciling invoices."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators import billing, integrity, star
from tallyward.plans.billing import InvoiceTable, run_billing
from tallyward.sources.storage import new_scratch_path
from tallyward.sources.tables import read_table, read_tables

SECOND_DELIVERY_START = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)
YEAR_END = datetime.date(2024, 12, 31)


def derive_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every completed appointment and persist the invoices."""
    tables = read_tables(spark, data_dir, "appointments", "fee_adjustments")
    return run_billing(*tables, new_scratch_path(spark, "billing-run"), run_name="all")


def merge_billing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial invoices, upsert their updates in two batches and return the result."""
    initial_invoices, updates = read_tables(
        spark, data_dir, "billing", "billing_updates"
    )
    is_first_delivery = F.col("changed_at") < SECOND_DELIVERY_START
    invoice_table = InvoiceTable(spark, new_scratch_path(spark, "invoices"))
    invoice_table.open(initial_invoices)
    invoice_table.merge("early-changes", updates.filter(is_first_delivery))
    invoice_table.merge("late-changes", updates.filter(~is_first_delivery))
    return invoice_table.read()


def monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoiced revenue and invoice count per month."""
    return star.monthly_billing(read_table(spark, data_dir, "billing"))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled sessions, duplicate invoices, patient mismatches and calculation errors."""
    tables = read_tables(spark, data_dir, "appointments", "billing")
    return integrity.billing_reconciliation(*tables)


def receivables_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending invoices by payment mode and age as of the end of 2024."""
    return billing.receivables_ageing(read_table(spark, data_dir, "billing"), YEAR_END)
