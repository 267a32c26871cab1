"""Report packs: named sets of tables that are written together from one snapshot of the data."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import catalogue, estimates, finance, overview, staff, workbook
from tallyward.operators.selection import Selection, apply_filters
from tallyward.plans.cleaning import CLEANED_TABLE, load_cleaned
from tallyward.session import run_concurrently
from tallyward.sources.csv import write_csv
from tallyward.sources.tables import write_table

log = logging.getLogger(__name__)

ReportPack = Mapping[str, Callable[[DataFrame], DataFrame]]
Writer = Callable[[DataFrame, str], DataFrame]

CATALOGUE_FOLDER = "catalogue"
WORKBOOK_FOLDER = "workbook"
DASHBOARD_FOLDER = "dashboard"
INSIGHT_TABLE = "insight_report"
SKETCH_TABLE = "patient_sketches"


def _build_report_pack(*reports: Callable[[DataFrame], DataFrame]) -> ReportPack:
    return {report.__name__: report for report in reports}


CATALOGUE_REPORTS = _build_report_pack(
    catalogue.department_performance,
    catalogue.monthly_appointments,
    catalogue.top_therapists,
    catalogue.attendance_by_city_type,
    catalogue.patient_retention,
    catalogue.revenue_leakage,
    catalogue.weekend_vs_weekday,
    catalogue.wait_time_distribution,
    catalogue.crisis_seasonality,
    catalogue.referral_effectiveness,
)

WORKBOOK_REPORTS = _build_report_pack(
    workbook.executive_summary,
    workbook.monthly_trend_pivot,
    workbook.monthly_attendance_alerts,
    workbook.therapist_directory,
    workbook.department_scorecard,
    workbook.therapist_department_scorecard,
    workbook.city_summary,
    workbook.referral_share,
)

DASHBOARD_REPORTS = _build_report_pack(
    overview.year_over_year_kpis,
    catalogue.monthly_appointments,
    overview.appointment_mix,
    overview.satisfaction_gauge,
    overview.weekday_month_heatmap,
    workbook.department_scorecard,
    staff.department_revenue_tree,
    staff.therapist_scorecard,
    staff.workload_satisfaction_trend,
    staff.top_crisis_therapists,
    workbook.city_summary,
    overview.department_city_hierarchy,
    overview.referral_attendance_counts,
    overview.age_type_counts,
    finance.financial_kpis,
    finance.monthly_fees_by_status,
    finance.revenue_waterfall,
    finance.payment_status_distribution,
    finance.leakage_by_department,
    finance.weekly_revenue,
    finance.financial_pivot,
)
DASHBOARD_DOWNLOADS = ("therapist_scorecard", "financial_pivot")


def write_report_pack(
    source: DataFrame, pack: ReportPack, folder: str, write: Writer = write_table
) -> dict[str, DataFrame]:
    """Overwrite each report in its own subfolder and return the written tables by name.

    ``source`` should be a persisted table, so that column pruning limits what each report reads
    and nothing has to be cached between reports.
    """

    def write_report(name: str) -> DataFrame:
        return write(pack[name](source), f"{folder}/{name}")

    outputs = run_concurrently(
        source.sparkSession, [partial(write_report, name) for name in pack]
    )
    return dict(zip(pack, outputs, strict=True))


def write_catalogue_reports(
    df: DataFrame, folder: str, write: Writer = write_table
) -> dict[str, DataFrame]:
    """Write the ten standard catalogue reports."""
    return write_report_pack(
        df, CATALOGUE_REPORTS, f"{folder}/{CATALOGUE_FOLDER}", write
    )


def management_workbook(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] | None = None,
    write: Writer = write_table,
    with_detail: bool = True,
) -> dict[str, DataFrame]:
    """Write the eight summary sheets from the persisted cleaned table.

    ``with_detail`` adds a full copy of that table, so the workbook can be shared standalone.
    """
    pack = {
        **({CLEANED_TABLE: lambda df: df} if with_detail else {}),
        **WORKBOOK_REPORTS,
        "monthly_trend_pivot": partial(workbook.monthly_trend_pivot, years=years),
    }
    return write_report_pack(
        load_cleaned(spark, folder), pack, f"{folder}/{WORKBOOK_FOLDER}", write
    )


def insight_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the insight report metrics from the persisted cleaned table."""
    metrics = workbook.insight_facts(load_cleaned(spark, folder))
    return write_table(metrics, f"{folder}/{INSIGHT_TABLE}")


@dataclass(frozen=True)
class Dashboard:
    """The written dashboard tables, and whether the filter selection matched no appointments."""

    tables: dict[str, DataFrame]
    is_empty: bool


def refresh_dashboard(df: DataFrame, folder: str, selection: Selection) -> Dashboard:
    """Filter a persisted table by ``selection`` and write all dashboard tables and both CSV downloads."""
    filtered = apply_filters(df, selection)
    is_empty = filtered.isEmpty()
    if is_empty:
        log.warning("No appointment matches %s; the dashboard will be empty", selection)
    output_path = f"{folder}/{DASHBOARD_FOLDER}"
    tables = write_report_pack(filtered, DASHBOARD_REPORTS, output_path)
    export_tasks = [
        partial(write_csv, tables[name], f"{output_path}/{name}_csv")
        for name in DASHBOARD_DOWNLOADS
    ]
    run_concurrently(df.sparkSession, export_tasks)
    return Dashboard(tables, is_empty)


def write_patient_sketches(df: DataFrame, folder: str) -> DataFrame:
    """Write the monthly sketches used to estimate distinct patient counts for any period."""
    return write_table(
        estimates.monthly_patient_sketches(df), f"{folder}/{SKETCH_TABLE}"
    )
