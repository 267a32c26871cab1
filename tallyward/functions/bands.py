"""Bucketing and classification rules for ages, wait times, scores and appointment types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CRISIS_TYPE = "Crisis Intervention"
CRISIS_KEYWORDS = ("crisis", "emergency")

# Bucket labels keyed by inclusive upper bound.
AGE_GROUPS = {25: "18-25", 35: "26-35", 45: "36-45", 55: "46-55"}
WAIT_BUCKETS = {3: "0-3 Days (Fast)", 7: "4-7 Days (Standard)"}
DASHBOARD_BANDS = {3.5: "Needs Improvement", 4.2: "Medium", 5: "High"}
INVOICE_AGE_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}


def bucketize(
    value: Column, labels: dict[float, str], default: str | None = None
) -> Column:
    """Return the label of the first upper bound >= ``value``; ``default`` if none or for null."""
    cases = [
        F.when(value <= upper_bound, label) for upper_bound, label in labels.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def age_group(age: Column) -> Column:
    """Return the reporting age group. Children fall in the first group and nulls in the last."""
    return bucketize(age, AGE_GROUPS, "56+")


def wait_bucket(days: Column) -> Column:
    """Bucket a wait time as fast, standard or delayed. Null counts as delayed."""
    return bucketize(days, WAIT_BUCKETS, "8+ Days (Delayed)")


def invoice_age_bucket(days: Column) -> Column:
    """Return the ageing bucket for an invoice's age in days."""
    return F.when(days.isNull(), "Undated").otherwise(
        bucketize(days, INVOICE_AGE_BUCKETS, "91+")
    )


def dashboard_band(score: Column) -> Column:
    """Return the dashboard performance band, or null for a mean score outside (0, 5]."""
    return F.when(score > 0, bucketize(score, DASHBOARD_BANDS))


def report_band(score: Column) -> Column:
    """Return the workbook performance band, which uses lower thresholds than the dashboard."""
    return (
        F.when(score > 4, "High")
        .when(score >= 3, "Medium")
        .when(score < 3, "Needs Improvement")
        .otherwise("N/A")
    )


def gauge_zone(score: Column) -> Column:
    """Return the satisfaction gauge colour. Lower bounds are inclusive."""
    return F.when(score >= 4, "green").when(score >= 3, "yellow").when(score < 3, "red")


def mentions_crisis(appointment_type: Column) -> Column:
    """Return whether the type contains a crisis keyword (case-insensitive); false for null."""
    return F.coalesce(
        appointment_type.rlike("(?i)" + "|".join(CRISIS_KEYWORDS)), F.lit(False)
    )
