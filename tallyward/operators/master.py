"""The denormalized master table built from the star schema, and the reports derived from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.operators.joins import HotKeys, join_children
from tallyward.operators.totals import union_all
from tallyward.sources.tables import conform_to_schema


def add_master_features(df: DataFrame) -> DataFrame:
    """Add month ('YYYY-MM'), year and revenue (the invoiced amount, whether paid or not)."""
    return df.withColumns(
        {
            "month": dates.year_month("appointment_date"),
            "year": F.year("appointment_date"),
            "revenue": F.coalesce("final_amount", F.lit(0).cast(schemas.MONEY)),
        }
    )


def with_invoice_details(appointments: DataFrame, billing: DataFrame) -> DataFrame:
    """Left join appointments to invoices: one row per invoice, or null details if unbilled."""
    invoice_details = billing.select("appointment_id", *schemas.INVOICE_DETAILS.names)
    return join_children(appointments, invoice_details, "appointment_id")


def build_master(
    appointments: DataFrame,
    patients: DataFrame,
    clinicians: DataFrame,
    billing: DataFrame,
) -> DataFrame:
    """Join every appointment to its patient, clinician and invoice details.

    All appointments are preserved, and duplicate join keys on any side fan out into multiple
    rows. Both dimension tables grow with the clinic, so neither is assumed to be small. They
    are joined last to keep rows narrow during the shuffle for the invoice join.
    """
    appointments = conform_to_schema(
        appointments, schemas.APPOINTMENTS, "Table appointments"
    )
    dimensions = {
        "patient_id": conform_to_schema(patients, schemas.PATIENTS, "Table patients"),
        "clinician_id": conform_to_schema(
            clinicians, schemas.CLINICIANS, "Table clinicians"
        ),
    }
    master = with_invoice_details(
        appointments, conform_to_schema(billing, schemas.BILLING, "Table billing")
    )
    for join_key, dimension in dimensions.items():
        master = join_children(
            master, dimension, join_key, HotKeys(appointments, join_key)
        )
    return add_master_features(master).select(*schemas.MASTER.names)


def star_summary(master: DataFrame, feedback: DataFrame) -> DataFrame:
    """Summarize patients, appointments, revenue, no-show rate and mean satisfaction in one row."""
    no_show_count = F.count_if(F.col("appointment_status") == M.NO_SHOW)
    avg_satisfaction = feedback.agg(
        F.avg(M.valid_rating("satisfaction_score"))
    ).scalar()
    return master.agg(
        F.count_distinct("patient_id").alias("total_patients"),
        M.rows().alias("total_appointments"),
        M.revenue().alias("total_revenue"),
        F.try_divide(no_show_count, M.rows()).alias("no_show_rate"),
    ).withColumn("avg_satisfaction", avg_satisfaction)


def star_monthly_revenue(master: DataFrame) -> DataFrame:
    """Sum revenue by appointment month. A month with only unbilled appointments shows 0."""
    by_month = master.dropna(subset="month").groupBy("month")
    return by_month.agg(M.revenue().alias("revenue")).orderBy("month")


def _aggregate_by_clinician(master: DataFrame, by_id: bool) -> DataFrame:
    keys = ["clinician_id", "clinician_name"] if by_id else ["clinician_name"]
    return master.groupBy(keys).agg(
        *M.alias_columns(total_sessions=M.rows(), total_revenue=M.revenue())
    )


def clinician_performance(master: DataFrame, by_id: bool = False) -> DataFrame:
    """Aggregate sessions of any status and revenue per clinician name.

    Set ``by_id`` to also group by id, which separates clinicians who share a name.
    """
    return _aggregate_by_clinician(master, by_id).dropna(subset="clinician_name")


def patients_by_gender(master: DataFrame) -> DataFrame:
    """Count distinct patients with at least one appointment, per gender."""
    by_gender = master.dropna(subset="gender").groupBy("gender")
    return by_gender.agg(F.count_distinct("patient_id").alias("patient_count"))


def star_insight_facts(master: DataFrame, by_id: bool = False) -> DataFrame:
    """Return one row with volume, revenue, revenue per appointment and top-earning clinician."""
    appointment_count = M.sum_or_zero("total_sessions")
    revenue = M.sum_or_zero("total_revenue")
    avg_revenue = F.coalesce(
        F.try_divide(revenue.cast("double"), appointment_count), F.lit(0.0)
    )
    return _aggregate_by_clinician(master, by_id).agg(
        appointment_count.alias("total_appointments"),
        revenue.cast(schemas.MONEY_TOTAL).alias("total_revenue"),
        avg_revenue.alias("revenue_per_appointment"),
        M.top_by_score("clinician_name", "total_revenue")["name"].alias(
            "top_clinician"
        ),
    )


def unpivot_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot sheets into (sheet, label, measure, value) rows.

    The label comes from the sheet's first string column, or is 'All' if it has none.
    """

    def unpivot_sheet(title: str, sheet: DataFrame) -> DataFrame:
        label_cols = [name for name, dtype in sheet.dtypes if dtype == "string"]
        measure_cols = [name for name in sheet.columns if name not in label_cols]
        return sheet.select(
            F.lit(title).alias("sheet"),
            (F.col(label_cols[0]) if label_cols else F.lit("All")).alias("label"),
            *[F.col(name).cast("double") for name in measure_cols],
        ).unpivot(["sheet", "label"], measure_cols, "measure", "value")

    return union_all(unpivot_sheet(title, sheet) for title, sheet in sheets.items())
