"""Maintain each patient's outstanding balance from a stream of out-of-order invoice updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.functions.measures import PENDING
from tallyward.operators.billing import (
    get_effective_updates,
    patient_balances,
    filter_pending_invoices,
)
from tallyward.operators.joins import skew_safe_join
from tallyward.plans.billing import INITIAL_COMMIT, InvoiceTable
from tallyward.sources.storage import materialized
from tallyward.sources.upserts import DELETED_COLUMN, UpsertTable
from tallyward.streaming import feeds

_BALANCE_SCHEMA = schemas.schema(
    patient_id=schemas.STRING,
    pending_invoices=schemas.LONG,
    pending_amount=schemas.MONEY_TOTAL,
    oldest_invoice_date=schemas.DATE,
)
_PENDING_INVOICE_SCHEMA = schemas.schema(
    invoice_id=schemas.STRING,
    patient_id=schemas.STRING,
    final_amount=schemas.MONEY,
    payment_status=schemas.STRING,
    invoice_date=schemas.DATE,
)


def get_balance_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the balance table, which has one row per patient with pending invoices."""
    return UpsertTable(
        spark, f"{folder}/balances", _BALANCE_SCHEMA, ["patient_id"], bucketed=True
    )


def get_pending_invoice_changes(
    pending_invoices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return changes to invoices that were or become pending, with a ``former_patient`` column."""
    affected_invoices = pending_invoices.join(changes, "invoice_id", "left_semi")
    former_patients = affected_invoices.select(
        "invoice_id", F.col("patient_id").alias("former_patient")
    )
    is_pending = (
        ~F.col("is_void")
        & (F.col("payment_status") == PENDING)
        & F.isnotnull("patient_id")
    )
    return (
        changes.join(former_patients, "invoice_id", "left")
        .filter(is_pending | F.isnotnull("former_patient"))
        .select(
            *_PENDING_INVOICE_SCHEMA.names,
            "former_patient",
            (~is_pending.eqNullSafe(True)).alias(DELETED_COLUMN),
        )
    )


def compute_balance_changes(
    pending_table: UpsertTable, changes: DataFrame
) -> DataFrame:
    """Recompute the balances affected by the output of :func:`get_pending_invoice_changes`.

    Patients with no remaining pending invoices are marked as deleted. Balances are recomputed
    from the affected patients' invoices because the oldest date cannot be updated incrementally.
    """
    affected_id = F.explode(F.array("patient_id", "former_patient")).alias("patient_id")
    affected_patients = changes.select(affected_id).dropna().distinct()
    merged_invoices = pending_table.with_changes(changes)
    patient_invoices = skew_safe_join(
        merged_invoices, affected_patients, "patient_id", "left_semi"
    )
    balances = affected_patients.join(
        patient_balances(patient_invoices), "patient_id", "left"
    )
    return balances.withColumn(DELETED_COLUMN, F.col("pending_invoices").isNull())


def start_invoice_balances(
    billing: DataFrame, updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Initialize balances from ``billing`` and start a query that applies the ``updates`` stream.

    Each micro-batch reads the invoice table once, to look up the versions of its own invoices.
    Balances are computed from a narrow table that contains only pending invoices.
    """
    spark = billing.sparkSession
    invoices = InvoiceTable(spark, folder)
    balances = get_balance_table(spark, folder)
    pending_table = UpsertTable(
        spark,
        f"{folder}/pending_invoices",
        _PENDING_INVOICE_SCHEMA,
        ["invoice_id"],
        bucketed=True,
    )
    if not balances.has(INITIAL_COMMIT):
        invoices.open(billing)
        pending_table.commit(
            INITIAL_COMMIT,
            filter_pending_invoices(invoices.read()).dropna(subset="patient_id"),
        )
        balances.commit(INITIAL_COMMIT, patient_balances(pending_table.read()))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        commit_name = feeds.get_commit_name(batch_id)
        if invoices.versions.has(commit_name):
            return
        with (
            materialized(
                get_effective_updates(invoices.versions.parts(), batch)
            ) as changes,
            materialized(
                get_pending_invoice_changes(pending_table.read(), changes)
            ) as pending_changes,
        ):
            # Commit downstream tables first, so that a replay after a partial failure computes
            # the same changes for the tables that are still uncommitted.
            balances.commit(
                commit_name, compute_balance_changes(pending_table, pending_changes)
            )
            pending_table.commit(commit_name, pending_changes)
            invoices.versions.commit(commit_name, changes)

    writer = updates.writeStream.foreachBatch(apply_batch)
    return feeds.start(spark, writer, balances.folder, interval)
