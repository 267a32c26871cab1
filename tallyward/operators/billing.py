"""Appointment pricing, invoice update ordering and receivables ageing."""

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import bands
from tallyward.functions import measures as M
from tallyward.operators.star import filter_completed

# Standard price of each session type, in dollars.
RATE_CARD = {"Therapy": 150, "Diagnosis": 250, "Follow-up": 100, "Consultation": 120}
# Discounts apply only to amounts above this threshold.
DISCOUNT_THRESHOLD = 150

RateCard = Mapping[str, int | Decimal]


def _lookup_rate(rates: RateCard) -> Column:
    rate_cases = [
        F.when(F.col("session_type") == session_type, F.lit(rate))
        for session_type, rate in rates.items()
    ]
    return F.coalesce(*rate_cases, F.lit(None)).cast(schemas.MONEY)


def find_unpriced_appointments(
    appointments: DataFrame, rates: RateCard = RATE_CARD
) -> DataFrame:
    """Return completed appointments that cannot be billed because their session type has no rate."""
    return (
        filter_completed(appointments).filter(_lookup_rate(rates).isNull()).distinct()
    )


def derive_invoices(
    appointments: DataFrame, fee_adjustments: DataFrame, rates: RateCard = RATE_CARD
) -> DataFrame:
    """Build one invoice per completed appointment with a rate, applying front desk adjustments.

    The invoice id is derived from the appointment id, so ids are deterministic across runs.
    """
    sessions = (
        filter_completed(appointments)
        .select(
            "appointment_id",
            "patient_id",
            "appointment_date",
            _lookup_rate(rates).alias("rate"),
        )
        .dropna(subset="rate")
        .distinct()
        .join(fee_adjustments, "appointment_id", "left")
        .fillna(0, ["adjustment", "offered_discount"])
    )
    amount = F.col("rate") + F.col("adjustment")
    discount = F.when(amount > DISCOUNT_THRESHOLD, F.col("offered_discount")).otherwise(
        0
    )
    return sessions.select(
        F.concat(F.lit("INV-"), "appointment_id").alias("invoice_id"),
        "appointment_id",
        "patient_id",
        F.col("appointment_date").alias("invoice_date"),
        amount.cast(schemas.MONEY).alias("amount"),
        discount.cast(schemas.MONEY).alias("discount"),
        (amount - discount).cast(schemas.MONEY).alias("final_amount"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each invoice by changed_at, breaking ties by greatest update_id.

    This uses an aggregate rather than a window, so invoices with many updates are partially
    aggregated before the shuffle.
    """
    payload = F.struct(
        *[name for name in schemas.BILLING_UPDATES.names if name != "invoice_id"]
    )
    latest = F.max_by(payload, F.struct("changed_at", "update_id")).alias("latest")
    return updates.groupBy("invoice_id").agg(latest).select("invoice_id", "latest.*")


def get_effective_updates(
    stored_versions: Iterable[DataFrame], updates: DataFrame
) -> DataFrame:
    """Return the :func:`get_latest_updates` rows newer than every stored version of their invoice."""
    version = F.struct("changed_at", "update_id")
    is_stale = (F.col("invoice_id") == F.col("stored_id")) & (
        version <= F.col("stored")
    )
    effective_updates = get_latest_updates(updates)
    for versions_df in stored_versions:
        stored_df = versions_df.filter(F.col("changed_at").isNotNull()).select(
            "invoice_id", version
        )
        effective_updates = effective_updates.join(
            stored_df.toDF("stored_id", "stored"), is_stale, "left_anti"
        )
    return effective_updates


def filter_pending_invoices(invoices: DataFrame) -> DataFrame:
    """Return the invoices whose payment is still pending."""
    return invoices.filter(F.col("payment_status") == M.PENDING)


def patient_balances(invoices: DataFrame) -> DataFrame:
    """Return each patient's outstanding balance, omitting patients with no pending invoices.

    Expects one row per invoice.
    """
    return (
        filter_pending_invoices(invoices)
        .dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(
            M.rows().alias("pending_invoices"),
            M.sum_or_zero("final_amount").alias("pending_amount"),
            F.min("invoice_date").alias("oldest_invoice_date"),
        )
    )


def receivables_ageing(billing: DataFrame, as_of: datetime.date) -> DataFrame:
    """Aggregate pending invoices by payment mode and age, with each bucket's share of its mode."""
    age_bucket = bands.invoice_age_bucket(F.datediff(F.lit(as_of), "invoice_date"))
    bucket_totals = (
        filter_pending_invoices(billing)
        .select("invoice_id", "payment_mode", "invoice_date", "final_amount")
        .distinct()
        .groupBy("payment_mode", age_bucket.alias("age_bucket"))
        .agg(
            *M.alias_columns(
                invoices=M.rows(), pending_amount=M.sum_or_zero("final_amount")
            )
        )
    )
    mode_total = F.sum("pending_amount").over(Window.partitionBy("payment_mode"))
    share = F.try_divide(
        F.col("pending_amount").cast("double"), mode_total.cast("double")
    )
    return bucket_totals.withColumn("share_of_mode", share)
