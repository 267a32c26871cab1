"""Integrity checks for constraints that the star schema declares but its extracts don't enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.operators.joins import skew_safe_join
from tallyward.operators.totals import union_all
from tallyward.sources.storage import materialize

PRIMARY_KEYS = {
    "patients": "patient_id",
    "clinicians": "clinician_id",
    "appointments": "appointment_id",
    "billing": "invoice_id",
}
# Each foreign key references the primary key of the same name.
FOREIGN_KEYS = {
    "appointments": ("patient_id", "clinician_id"),
    "billing": ("appointment_id", "patient_id"),
}


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate primary keys, orphaned foreign keys and affected rows for each key column.

    Each table is scanned once. A single aggregation counts every key value per table, which
    covers all eight checks without a join.
    """
    keys_by_table = {
        table_name: (key, *FOREIGN_KEYS.get(table_name, ()))
        for table_name, key in PRIMARY_KEYS.items()
    }
    parent_table_by_key = {key: table_name for table_name, key in PRIMARY_KEYS.items()}
    key_values_df = union_all(
        tables[table_name]
        .unpivot([], list(columns), "key", "value")
        .withColumn("source", F.lit(table_name))
        for table_name, columns in keys_by_table.items()
    )
    counts_df = (
        key_values_df.dropna()
        .groupBy("key", "value")
        .agg(
            *[
                F.count_if(F.col("source") == table_name).alias(table_name)
                for table_name in keys_by_table
            ]
        )
    )

    def build_check(table_name: str, key: str) -> Column:
        is_primary = parent_table_by_key[key] == table_name
        row_count = F.col(table_name)
        is_invalid = (
            row_count > 1
            if is_primary
            else (row_count > 0) & (F.col(parent_table_by_key[key]) == 0)
        )
        is_violation = (F.col("key") == key) & is_invalid
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit("primary" if is_primary else "foreign").alias("key_kind"),
            F.count_if(is_violation).alias("bad_values"),
            M.sum_or_zero(row_count, where=is_violation).alias("bad_rows"),
        )

    checks = [
        build_check(table_name, key)
        for table_name, columns in keys_by_table.items()
        for key in columns
    ]
    return counts_df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def billing_reconciliation(
    appointments_df: DataFrame, billing_df: DataFrame
) -> DataFrame:
    """Return one row per discrepancy between bookings and invoices. Duplicate rows count once."""
    bookings_df = appointments_df.select(
        "appointment_id",
        F.col("patient_id").alias("booked_patient"),
        F.col("appointment_status").eqNullSafe(M.COMPLETED).alias("is_completed"),
    )
    # Summarize both tables per appointment ID; is_completed is null if there is no booking.
    summary_df = materialize(
        union_all(
            [bookings_df, billing_df.select("appointment_id", "invoice_id").dropna()]
        )
        .groupBy("appointment_id")
        .agg(
            F.max("booked_patient").alias("booked_patient"),
            F.max("is_completed").alias("is_completed"),
            (F.count("invoice_id") > 0).alias("is_billed"),
            (F.min("invoice_id") < F.max("invoice_id")).alias("is_billed_twice"),
        )
    )
    unbilled_df = summary_df.filter(F.col("is_completed") & ~F.col("is_billed")).select(
        F.lit("unbilled").alias("issue"), "appointment_id"
    )

    expected_amount = F.col("amount") - F.coalesce("discount", F.lit(0))
    amount_matches = (
        (F.col("final_amount") == expected_amount).eqNullSafe(True).alias("adds_up")
    )
    invoices_df = billing_df.select(
        "invoice_id", "appointment_id", "patient_id", amount_matches
    )
    issue_conditions = {
        "unknown_appointment": F.col("is_completed").isNull(),
        "not_completed": ~F.col("is_completed"),
        "billed_twice": F.col("is_billed_twice"),
        "patient_mismatch": F.col("patient_id") != F.col("booked_patient"),
        "amount_mismatch": ~F.col("adds_up"),
    }
    issues = F.array(
        *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    invoice_issues_df = (
        skew_safe_join(invoices_df, summary_df, "appointment_id", "left")
        .select(F.explode(issues).alias("issue"), "appointment_id", "invoice_id")
        .dropna(subset="issue")
        .distinct()
    )
    return union_all([invoice_issues_df, unbilled_df])
