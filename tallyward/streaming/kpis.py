"""Maintain provisional monthly KPIs per department from a stream of raw appointments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.functions.digests import row_digest
from tallyward.operators import cleaning
from tallyward.operators.workbook import ATTENDANCE_TARGET
from tallyward.sources.storage import materialized
from tallyward.sources.upserts import UpsertTable
from tallyward.streaming import feeds
from tallyward.streaming.distinct import deduplicate_stream

_KEY_SCHEMA = schemas.schema(month=schemas.STRING, department=schemas.STRING)
_COUNTER_SCHEMA = schemas.schema(
    appointments=schemas.LONG,
    revenue=schemas.DOUBLE,
    unpriced=schemas.LONG,
    attended=schemas.LONG,
    attendance_known=schemas.LONG,
)


def _sum_counters():
    return [F.sum(name).alias(name) for name in _COUNTER_SCHEMA.names]


class KpiTable:
    """Additive counters per month and department. Rates are derived on read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = schemas.schema(_KEY_SCHEMA, _COUNTER_SCHEMA)
        self.counters = UpsertTable(
            spark, f"{folder}/monthly_kpis", schema, _KEY_SCHEMA.names
        )

    def add(self, commit_name: str, increments: DataFrame) -> None:
        """Increment the counters at most once per commit name, upserting only affected groups."""
        combined = increments.withColumn("is_raised", F.lit(True)).unionByName(
            self.counters.read(), allowMissingColumns=True
        )
        totals = combined.groupBy(_KEY_SCHEMA.names).agg(
            *_sum_counters(), F.bool_or("is_raised").alias("is_raised")
        )
        self.counters.commit(commit_name, totals.filter("is_raised"))

    def read(self) -> DataFrame:
        """Return the current KPIs, including the attendance rate and alert flag."""
        rate = F.try_divide("attended", "attendance_known")
        derived_columns = {
            "attendance_rate": rate,
            "is_alert": (rate < ATTENDANCE_TARGET).eqNullSafe(True),
        }
        return (
            self.counters.read()
            .withColumns(derived_columns)
            .drop("attended", "attendance_known")
        )


def compute_counter_increments(raw: DataFrame) -> DataFrame:
    """Return each raw row's counter increments, with a row digest for deduplication.

    Only the date and age cleaning rules are applied, because they do not depend on other rows.
    Imputing a negative fee requires the median for its type, so it counts as unpriced instead
    of as revenue.
    """
    df = cleaning.nan_to_null(raw).withColumn("digest", row_digest(schemas.RAW_COLUMNS))
    fee = F.col("session_fee")
    is_collected = (F.col("payment_status") == M.PAID) & (fee >= 0)
    return cleaning.normalize_dates(cleaning.drop_invalid_ages(df)).select(
        "digest",
        dates.year_month("appointment_date").alias("month"),
        "department",
        F.lit(1).alias("appointments"),
        F.when(is_collected, fee).otherwise(0.0).alias("revenue"),
        (fee < 0).eqNullSafe(True).cast("int").alias("unpriced"),
        F.col("attended").eqNullSafe(True).cast("int").alias("attended"),
        F.col("attended").isNotNull().cast("int").alias("attendance_known"),
    )


def start_monthly_kpis(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates deduplicated rows by appointment month, including late data."""
    table = KpiTable(raw.sparkSession, folder)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark only saves state when a batch is executed, so run it even if its commit is skipped.
        with materialized(
            batch.groupBy(_KEY_SCHEMA.names).agg(*_sum_counters())
        ) as increments:
            table.add(feeds.get_commit_name(batch_id), increments)

    new_rows = deduplicate_stream(compute_counter_increments(raw))
    writer = new_rows.writeStream.outputMode("update").foreachBatch(apply_batch)
    return feeds.start(raw.sparkSession, writer, table.counters.folder, interval)
