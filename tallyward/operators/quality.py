"""Data quality checks for issues that need manual review and are not fixed during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.functions.text import strip_to_null
from tallyward.operators.cleaning import count_fees, compute_median_fees, nan_to_null
from tallyward.operators.joins import skew_safe_join
from tallyward.sources.storage import materialize

FREE_TEXT_LABEL_COLUMNS = (
    "department",
    "appointment_type",
    "patient_gender",
    "city",
    "payment_status",
    "referral_source",
)


def label_variants(
    df: DataFrame, columns: Sequence[str] = FREE_TEXT_LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from their most frequent spelling only in case or padding.

    Reports compare strings exactly, so each variant forms a separate group, and a fee marked
    with lowercase 'paid' is not counted as revenue.
    """
    variant_counts = materialize(
        df.unpivot([], list(columns), "column_name", "variant")
        .dropna()
        .groupBy("column_name", "variant")
        .agg(M.rows().alias("row_count"))
        .withColumn("label", F.lower(strip_to_null(F.col("variant"))))
    )
    canonical_spellings = variant_counts.groupBy("column_name", "label").agg(
        M.top_by_score("variant", "row_count")["name"].alias("usual_spelling")
    )
    return (
        variant_counts.join(canonical_spellings, ["column_name", "label"])
        .filter(F.col("variant") != F.col("usual_spelling"))
        .select("column_name", "variant", "usual_spelling", "row_count")
    )


def fee_outliers(raw_df: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find rows whose fee exceeds ``factor`` times the median for their appointment type.

    This catches data entry errors such as a digit typed twice.
    """
    fees = nan_to_null(raw_df).select(
        "patient_id",
        "appointment_date",
        "therapist_id",
        "appointment_type",
        "session_fee",
    )
    medians = compute_median_fees(count_fees(fees)).select(
        "appointment_type", F.col("median").alias("median_fee")
    )
    fees_with_median = skew_safe_join(fees, materialize(medians), "appointment_type")
    median_fee = F.col("median_fee")
    return fees_with_median.filter(
        (median_fee > 0) & (F.col("session_fee") > median_fee * factor)
    ).select(*fees.columns, median_fee)


def therapist_name_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find therapist (id, name) pairs where the id has multiple names or the name multiple ids.

    Grouping by name splits one therapist in the first case and merges several in the second.
    """
    count_cols = {"therapist_id": "names_of_id", "therapist_name": "ids_of_name"}
    pairs = materialize(
        raw_df.dropna(subset=list(count_cols))
        .groupBy(*count_cols)
        .agg(M.rows().alias("row_count"))
    )
    with_counts = pairs
    for key, count_col in count_cols.items():
        with_counts = skew_safe_join(
            with_counts, pairs.groupBy(key).agg(M.rows().alias(count_col)), key
        )
    return with_counts.filter(F.greatest(*count_cols.values()) > 1).select(
        *pairs.columns, *count_cols.values()
    )
