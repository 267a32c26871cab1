"""Financial dashboard tables covering billed fees, collected revenue and revenue leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.functions import measures as M
from tallyward.operators.totals import grand_total, with_total_row

BILLED_STATUSES = (M.PAID, M.PENDING, M.WAIVED)


def financial_kpis(data: DataFrame) -> DataFrame:
    """Return one row with revenue, leakage, total billed, collection rate and average fee."""
    collection_rate = F.when(
        M.total_fees() > 0, M.percent(M.revenue(), M.total_fees())
    ).otherwise(0.0)
    return data.agg(
        M.revenue().alias("revenue_collected"),
        M.total_fees(*M.UNCOLLECTED_STATUSES).alias("leakage"),
        M.total_fees().alias("total_billed"),
        collection_rate.alias("collection_rate_pct"),
        F.avg("session_fee").alias("avg_session_fee"),
    )


def monthly_fees_by_status(data: DataFrame) -> DataFrame:
    """Sum fees by calendar month and payment status, across all years."""
    month_abbr = dates.month_abbreviation(F.col("month_num")).alias("month_abbr")
    return (
        data.dropna(subset="payment_status")
        .groupBy("month_num", "payment_status")
        .agg(M.total_fees().alias("total_fees"))
        .select("month_num", month_abbr, "payment_status", "total_fees")
        .orderBy("month_num", "payment_status")
    )


def revenue_waterfall(data: DataFrame) -> DataFrame:
    """Return the four waterfall chart steps from total billed to net collected."""
    steps = [
        ("Total Billed", "relative", M.total_fees()),
        ("Pending", "relative", 0 - M.total_fees(M.PENDING)),
        ("Waived", "relative", 0 - M.total_fees(M.WAIVED)),
        ("Net Collected", "total", M.total_fees(M.PAID)),
    ]
    step_structs = [
        F.struct(
            *M.alias_columns(
                step_order=F.lit(order),
                step_name=F.lit(name),
                measure=F.lit(measure),
                amount=amount,
            )
        )
        for order, (name, measure, amount) in enumerate(steps, start=1)
    ]
    return data.agg(F.array(*step_structs).alias("steps")).select(F.inline("steps"))


def payment_status_distribution(data: DataFrame) -> DataFrame:
    """Return total fees per payment status and each status's share of the grand total."""
    status_totals_df = (
        data.dropna(subset="payment_status")
        .groupBy("payment_status")
        .agg(M.total_fees().alias("total_fees"))
    )
    share = F.try_divide("total_fees", grand_total(status_totals_df, "total_fees"))
    return status_totals_df.withColumn("share", share)


def leakage_by_department(data: DataFrame) -> DataFrame:
    """Sum pending and waived fees for each department that has any, in ascending order."""
    return (
        data.filter(F.col("payment_status").isin(*M.UNCOLLECTED_STATUSES))
        .dropna(subset="department")
        .groupBy("department")
        .agg(M.total_fees().alias("leakage"))
        .orderBy("leakage", "department")
    )


def financial_pivot(data: DataFrame) -> DataFrame:
    """Pivot fees by department and payment status, with totals, collection rate and leakage."""
    fees_df = (
        data.dropna(subset="payment_status")
        .groupBy("department", "payment_status")
        .agg(M.total_fees().alias("session_fee"))
    )
    total_billed = M.total_fees(*BILLED_STATUSES)
    metrics = {
        "paid": M.total_fees(M.PAID),
        "pending": M.total_fees(M.PENDING),
        "waived": M.total_fees(M.WAIVED),
        "other_statuses": M.sum_or_zero(
            "session_fee", ~F.col("payment_status").isin(*BILLED_STATUSES)
        ),
        "grand_total": M.total_fees(),
        "total_billed": total_billed,
        "collection_rate_pct": F.coalesce(
            M.percent(M.total_fees(M.PAID), total_billed), F.lit(0.0)
        ),
        "leakage": M.total_fees(*M.UNCOLLECTED_STATUSES),
    }
    pivot_df = with_total_row(fees_df, "department", "Grand Total", **metrics)
    return pivot_df.select("is_total", "department", *metrics).orderBy(
        "is_total", "department"
    )


def weekly_revenue(data: DataFrame, iso_year: bool = False) -> DataFrame:
    """Return revenue per year and ISO week number, with the average over weeks that have data.

    Uses the calendar year by default, so 30 December 2024 is grouped with the first days of 2024
    in week 1. Set ``iso_year`` to use the ISO week-numbering year, which never splits a week.
    """
    date = F.col("appointment_date")
    year = F.extract(F.lit("YEAROFWEEK"), date) if iso_year else F.col("year")
    weekly_df = data.groupBy(
        *M.alias_columns(year=year, week_num=F.weekofyear(date))
    ).agg(M.revenue().alias("revenue"))
    return weekly_df.withColumn(
        "avg_weekly_revenue", weekly_df.agg(F.avg("revenue")).scalar()
    )


def cumulative_monthly_revenue(data: DataFrame) -> DataFrame:
    """Return monthly revenue and its running total. The global window has one row per month."""
    monthly_df = data.groupBy("year", "month_num").agg(M.revenue().alias("revenue"))
    running_total = F.sum("revenue").over(Window.orderBy("year", "month_num"))
    return monthly_df.withColumn("cumulative_revenue", running_total)
