"""Track completed appointments that have no invoice within the grace period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.operators.star import filter_completed
from tallyward.operators.totals import union_all
from tallyward.sources.storage import materialized
from tallyward.sources.upserts import DELETED_COLUMN, UpsertTable
from tallyward.streaming import feeds

GRACE_DAYS = 7

_BOOKING_COLUMNS = ("patient_id", "clinician_id", "appointment_date")
_UNBILLED_SCHEMA = schemas.schema(
    appointment_id=schemas.STRING,
    patient_id=schemas.STRING,
    clinician_id=schemas.STRING,
    appointment_date=schemas.DATE,
    due_date=schemas.DATE,
)


def get_unbilled_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of appointments that have no on-time invoice so far."""
    path = f"{folder}/unbilled_appointments"
    return UpsertTable(spark, path, _UNBILLED_SCHEMA, ["appointment_id"], bucketed=True)


def compute_billing_status(
    appointments: DataFrame, billing: DataFrame, grace_days: int
) -> DataFrame:
    """Return completed, dated appointments with ``due_date`` and ``is_invoiced`` (on time) columns.

    A stream-stream outer join would require a watermark and so drop very late rows. Instead, the
    streams are unioned and aggregated by appointment, keeping the booking and its set of invoice
    dates as state. Neither is affected by duplicates or arrival order.
    """
    completed = filter_completed(appointments).dropna(subset="appointment_date")
    events = [
        completed.select("appointment_id", *_BOOKING_COLUMNS),
        billing.select("appointment_id", "invoice_date").dropna(),
    ]
    appointment_state = (
        union_all(events)
        .groupBy("appointment_id")
        .agg(
            *[F.first(name, ignorenulls=True).alias(name) for name in _BOOKING_COLUMNS],
            F.collect_set("invoice_date").alias("invoice_dates"),
        )
    )
    appointment_date = F.col("appointment_date")
    due_date = F.date_add(appointment_date, grace_days)
    is_invoiced = F.exists(
        "invoice_dates", lambda date: date.between(appointment_date, due_date)
    )
    return appointment_state.filter(appointment_date.isNotNull()).select(
        "appointment_id",
        *_BOOKING_COLUMNS,
        due_date.alias("due_date"),
        is_invoiced.alias("is_invoiced"),
    )


def start_unbilled_appointments(
    appointments: DataFrame,
    billing: DataFrame,
    folder: str,
    interval: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> StreamingQuery:
    """Upsert unbilled appointments on arrival and delete them once an on-time invoice arrives."""
    table = get_unbilled_table(appointments.sparkSession, folder)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark only saves state when a batch is executed, so run it even if its commit is skipped.
        with materialized(
            batch.withColumnRenamed("is_invoiced", DELETED_COLUMN)
        ) as updates:
            newly_invoiced = table.read().join(
                updates.filter(DELETED_COLUMN), "appointment_id", "left_semi"
            )
            deletes = newly_invoiced.withColumn(DELETED_COLUMN, F.lit(True))
            upserts = updates.filter(~F.col(DELETED_COLUMN))
            table.commit(feeds.get_commit_name(batch_id), upserts.unionByName(deletes))

    statuses = compute_billing_status(appointments, billing, grace_days)
    writer = statuses.writeStream.outputMode("update").foreachBatch(apply_batch)
    return feeds.start(appointments.sparkSession, writer, table.folder, interval)
