"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.storage import new_scratch_path
from tallyward.sources.tables import read_table, get_table_path
from tallyward.streaming import balances, feeds, intake, kpis, unbilled


def _read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return feeds.read_file_stream(spark, get_table_path(data_dir, table), table)


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded lines into typed, deduplicated appointments."""
    output_dir = new_scratch_path(spark, "stream-intake")
    intake.start_intake(
        _read_input_stream(spark, data_dir, "clinic_csv_lines"), output_dir
    ).awaitTermination()
    return intake.read_appointments(spark, output_dir)


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional monthly volume, revenue and attendance alerts per department."""
    output_dir = new_scratch_path(spark, "stream-kpis")
    kpis.start_monthly_kpis(
        _read_input_stream(spark, data_dir, "clinic_raw"), output_dir
    ).awaitTermination()
    return kpis.KpiTable(spark, output_dir).read()


def stream_invoice_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's outstanding balance after all payments, corrections and voids."""
    output_dir = new_scratch_path(spark, "stream-balances")
    billing = read_table(spark, data_dir, "billing")
    updates = _read_input_stream(spark, data_dir, "billing_updates")
    balances.start_invoice_balances(billing, updates, output_dir).awaitTermination()
    return balances.get_balance_table(spark, output_dir).read()


def stream_unbilled_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed sessions that were not invoiced within a week."""
    output_dir = new_scratch_path(spark, "stream-unbilled")
    input_streams = [
        _read_input_stream(spark, data_dir, table)
        for table in ("appointments", "billing")
    ]
    unbilled.start_unbilled_appointments(*input_streams, output_dir).awaitTermination()
    return unbilled.get_unbilled_table(spark, output_dir).read()
