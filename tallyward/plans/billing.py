"""Billing job and the persisted invoice table that payments and corrections are upserted into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.operators import billing
from tallyward.sources.tables import write_table
from tallyward.sources.upserts import UpsertTable

ISSUED_TABLE = "issued_invoices"
RATE_QUARANTINE_TABLE = "unpriced_appointments"
INVOICE_TABLE = "invoices"
INITIAL_COMMIT = "opening"


def run_billing(
    appointments: DataFrame,
    fee_adjustments: DataFrame,
    folder: str,
    run_name: str,
    rates: billing.RateCard = billing.RATE_CARD,
) -> DataFrame:
    """Issue invoices for unbilled completed appointments and return all invoices issued so far.

    Issued invoices are never repriced. Appointments without a rate are quarantined, and are
    billed by a later run once the rate card covers them.
    """
    new_invoices = billing.derive_invoices(appointments, fee_adjustments, rates)
    spark = new_invoices.sparkSession
    path = f"{folder}/{ISSUED_TABLE}"
    issued_table = UpsertTable(
        spark, path, new_invoices.schema, ["appointment_id"], bucketed=True
    )
    for part in issued_table.parts():
        new_invoices = new_invoices.join(part, "appointment_id", "left_anti")
    issued_table.commit(run_name, new_invoices)
    write_table(
        billing.find_unpriced_appointments(appointments, rates),
        f"{folder}/{RATE_QUARANTINE_TABLE}",
    )
    return issued_table.read()


def filter_active_invoices(versions: DataFrame) -> DataFrame:
    """Return the invoices whose stored version is not voided."""
    return versions.filter(~F.col("is_void")).select(*schemas.BILLING.names)


class InvoiceTable:
    """Current state of each invoice, stored with the latest update applied to it.

    Voided invoices are kept as tombstones so that a late-arriving older update cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/{INVOICE_TABLE}"
        schema = schemas.BILLING_UPDATES
        self.versions = UpsertTable(spark, path, schema, ["invoice_id"], bucketed=True)

    def open(self, invoices: DataFrame) -> None:
        """Load the initial invoice snapshot. Subsequent calls are no-ops."""
        default_columns = {
            "update_id": F.lit(None).cast(schemas.LONG),
            "changed_at": F.lit(None).cast(schemas.TIMESTAMP),
            "is_void": F.lit(False),
        }
        if self.versions.has(INITIAL_COMMIT):
            return
        snapshot = invoices.distinct().withColumns(default_columns)
        self.versions.commit(
            INITIAL_COMMIT,
            snapshot.join(self.versions.read(), "invoice_id", "left_anti"),
        )

    def merge(self, delivery_name: str, updates: DataFrame) -> None:
        """Atomically upsert a named batch of updates. Only changed invoices are written."""
        self.versions.commit(
            delivery_name, billing.get_effective_updates(self.versions.parts(), updates)
        )

    def read(self) -> DataFrame:
        """Return the current invoices, excluding voided ones."""
        return filter_active_invoices(self.versions.read())
