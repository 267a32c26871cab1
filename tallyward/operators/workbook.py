"""Tables for the management workbook and metrics for the insight report."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import bands, formats
from tallyward.functions import measures as M
from tallyward.operators.features import report_band
from tallyward.operators.totals import grand_total, with_total_row

ATTENDANCE_TARGET = 0.8


def _aggregate_by_department_and_therapist(
    data: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate measures overall, per department and per therapist in a single pass."""
    keys = ["department", "therapist_name"]
    is_overall = (F.grouping(keys[0]) == 1) & (F.grouping(keys[1]) == 1)
    grouping_sets = data.groupingSets([[], keys[:1], keys[1:]], *keys)
    return grouping_sets.agg(*M.alias_columns(is_overall=is_overall, **measures))


def _overall_measure(measure: str, if_empty: int | None = None) -> Column:
    value = F.max(F.when(F.col("is_overall"), F.col(measure)))
    return F.coalesce(value, F.lit(if_empty)).alias(measure)


def executive_summary(data: DataFrame) -> DataFrame:
    """Return one row of headline KPIs, including the busiest department and therapist."""
    metrics = _aggregate_by_department_and_therapist(
        data,
        total_appointments=M.rows(),
        total_revenue=M.revenue(),
        attendance_rate=M.attendance_rate(),
        avg_satisfaction=M.mean_satisfaction(),
        avg_wait_days=M.mean_wait_days(),
    )
    return metrics.agg(
        _overall_measure("total_appointments", if_empty=0),
        _overall_measure("total_revenue", if_empty=0),
        _overall_measure("attendance_rate"),
        _overall_measure("avg_satisfaction"),
        _overall_measure("avg_wait_days"),
        M.top_by_score("department", "total_appointments")["name"].alias(
            "most_active_department"
        ),
        M.top_by_score("therapist_name", "total_appointments")["name"].alias(
            "top_therapist"
        ),
    )


def insight_facts(data: DataFrame) -> DataFrame:
    """Return one row with the metrics quoted in the written insight report."""
    metrics = _aggregate_by_department_and_therapist(
        data,
        total_appointments=M.rows(),
        total_revenue=M.revenue(),
        attendance_pct=M.attendance_pct(),
        dropout_risk_pct=M.percent(M.rows() - M.attended(), M.rows()),
        avg_satisfaction=M.mean_satisfaction(),
        avg_wait_days=M.mean_wait_days(),
        booked=M.booked_count(),
        rating=F.avg(F.when(F.col("attended"), F.col("satisfaction_score"))),
    )
    top_department = M.top_by_score("department", "booked")
    best_therapist = M.top_by_score("therapist_name", "rating")
    return metrics.agg(
        _overall_measure("total_appointments", if_empty=0),
        _overall_measure("total_revenue", if_empty=0),
        _overall_measure("attendance_pct"),
        _overall_measure("dropout_risk_pct"),
        _overall_measure("avg_satisfaction"),
        _overall_measure("avg_wait_days"),
        top_department["name"].alias("top_department"),
        top_department["score"].alias("top_department_appointments"),
        best_therapist["name"].alias("best_therapist"),
        best_therapist["score"].alias("best_therapist_satisfaction"),
    )


def best_rated_therapist(data: DataFrame) -> DataFrame:
    """Return the therapist with the highest mean satisfaction over attended sessions.

    No minimum session count is applied.
    """
    return (
        data.filter("attended")
        .dropna(subset=["therapist_name", "satisfaction_score"])
        .groupBy("therapist_name")
        .agg(M.mean_satisfaction().alias("avg_satisfaction"))
        .orderBy(F.desc("avg_satisfaction"), "therapist_name")
        .limit(1)
    )


def monthly_trend_pivot(
    data: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot monthly appointments, revenue and attendance by year.

    ``years`` defaults to all years in the data. The final 'Grand Total' row sums counts and
    revenue, but takes an unweighted mean of the monthly attendance rates.
    """
    if years is None:
        years = sorted(
            row.year for row in data.select("year").dropna().distinct().collect()
        )
    monthly_metrics = (
        data.filter(F.col("year").isin(list(years)))
        .groupBy("year", "month_num", "month")
        .agg(
            *M.alias_columns(
                appts=M.booked_count(), rev=M.revenue(), att_rate=M.attendance_rate()
            )
        )
    )

    def value_for_year(measure: str, year: int) -> Column:
        return F.when(F.col("year") == year, F.col(measure))

    total_row_default = F.when(F.grouping("month") == 1, 0)
    pivot_cols = {
        f"{measure}_{year}": F.coalesce(
            F.sum(value_for_year(measure, year)), total_row_default
        )
        for measure in ("appts", "rev")
        for year in years
    } | {f"att_rate_{year}": F.avg(value_for_year("att_rate", year)) for year in years}
    pivot_df = with_total_row(
        monthly_metrics,
        "month",
        "Grand Total",
        position=F.min("month_num"),
        **pivot_cols,
    )
    return pivot_df.orderBy("is_total", "position").select("month", *pivot_cols)


def is_low_attendance(threshold: float = ATTENDANCE_TARGET) -> Column:
    """Return whether a group's attendance rate is non-null and below the threshold."""
    return F.coalesce(M.attendance_rate() < threshold, F.lit(False))


def monthly_attendance_alerts(
    data: DataFrame, threshold: float = ATTENDANCE_TARGET
) -> DataFrame:
    """Return monthly volume, revenue and attendance, flagging attendance below ``threshold``."""
    return data.groupBy("year", "month_num").agg(
        M.booked_count().alias("appointments"),
        M.revenue().alias("revenue"),
        M.attendance_rate().alias("attendance_rate"),
        is_low_attendance(threshold).alias("is_alert"),
    )


def department_scorecard(data: DataFrame) -> DataFrame:
    """Return volume, attendance, satisfaction, revenue and wait per department, busiest first."""
    return (
        data.dropna(subset="department")
        .groupBy("department")
        .agg(
            M.booked_count().alias("total_appointments"),
            M.attended().alias("attended_count"),
            M.attendance_rate().alias("attendance_rate"),
            M.mean_satisfaction().alias("avg_satisfaction"),
            M.revenue().alias("total_revenue"),
            M.mean_wait_days().alias("avg_wait_time"),
        )
        .orderBy(F.desc("total_appointments"), "department")
    )


def therapist_department_scorecard(data: DataFrame) -> DataFrame:
    """Return metrics per therapist and department, with the workbook's performance band."""
    keys = ["therapist_name", "therapist_id", "department"]
    return (
        data.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            M.booked_count().alias("total_sessions"),
            M.attendance_rate().alias("attendance_rate"),
            M.mean_satisfaction().alias("avg_satisfaction"),
            M.revenue().alias("total_revenue"),
            F.count_if(F.col("appointment_type") == bands.CRISIS_TYPE).alias(
                "crisis_handled"
            ),
        )
        .transform(report_band, "avg_satisfaction")
    )


def city_summary(data: DataFrame) -> DataFrame:
    """Return appointments and revenue per city, fewest appointments first."""
    return (
        data.dropna(subset="city")
        .groupBy("city")
        .agg(
            M.booked_count().alias("appointments"),
            M.revenue().alias("revenue"),
            F.try_divide(M.revenue(), M.booked_count()).alias(
                "revenue_per_appointment"
            ),
        )
        .orderBy("appointments", "city")
    )


def referral_share(data: DataFrame) -> DataFrame:
    """Compute each referral source's share of the appointments with a non-null source."""
    source_counts = (
        data.dropna(subset="referral_source")
        .groupBy("referral_source")
        .agg(M.booked_count().alias("appointments"))
    )
    share = F.try_divide("appointments", grand_total(source_counts, "appointments"))
    return source_counts.withColumn("share", share)


def therapist_directory(data: DataFrame) -> DataFrame:
    """Return the distinct therapist (id, name) pairs, ordered by id."""
    return (
        data.select("therapist_id", "therapist_name")
        .distinct()
        .orderBy(F.asc_nulls_last("therapist_id"), F.asc_nulls_last("therapist_name"))
    )


def format_report(
    report: DataFrame, formatters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column in ``formatters`` with a formatted string column, ``<column>_text``."""
    return report.select(
        [
            (
                formatters[name](F.col(name)).alias(f"{name}_text")
                if name in formatters
                else F.col(name)
            )
            for name in report.columns
        ]
    )


def format_department_report(data: DataFrame) -> DataFrame:
    """Return each department's key metrics as formatted strings, ready to paste into a report."""
    metrics = (
        data.dropna(subset="department")
        .groupBy("department")
        .agg(
            M.rows().alias("appointments"),
            M.revenue().alias("revenue"),
            (-M.total_fees(*M.UNCOLLECTED_STATUSES)).alias("leakage"),
            F.avg("session_fee").alias("avg_fee"),
            M.total_fees().alias("billed"),
            M.attendance_pct().alias("attendance"),
        )
    )
    formatters = {
        "appointments": formats.grouped,
        "revenue": formats.rupees,
        "leakage": formats.rupees,
        "avg_fee": formats.rupees,
        "billed": formats.money,
        "attendance": formats.percentage,
    }
    return format_report(metrics, formatters)
