"""Test report behavior that unordered row comparisons do not cover."""

import pytest
from pyspark.sql import functions as F

from tallyward.errors import MissingInputError
from tallyward.operators import catalogue, cleaning, finance, journeys, staff, workbook
from tallyward.operators.defects import inject_defects
from tallyward.operators.features import add_reporting_columns
from tallyward.operators.selection import Selection, apply_filters
from tallyward.plans import reports
from tallyward.plans.cleaning import write_cleaned
from tallyward.queries.inputs import clinic_data
from tallyward.queries.listing import get_all_queries
from tallyward.sources.csv import read_export
from tallyward.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, make_raw_df, values


def make_appointments_df(spark, *overrides):
    return add_reporting_columns(
        cleaning.normalize_dates(make_raw_df(spark, *overrides))
    )


def make_row_for_date(date_str, **overrides):
    return {"appointment_date": date_str, **overrides}


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("department_performance", "total_revenue", True),
        ("revenue_leakage", "total_leakage_inr", True),
        ("crisis_seasonality", "appt_month_num", False),
        ("department_scorecard", "total_appointments", True),
        ("therapist_scorecard", "total_sessions", True),
        ("therapist_directory", "therapist_id", False),
        ("city_summary", "appointments", False),
        ("leakage_by_department", "leakage", False),
        ("monthly_billing", "month", True),
        ("clinician_productivity", "total_revenue_generated", True),
        ("session_type_demand", "frequency", True),
    ],
)
def test_report_is_sorted_with_nulls_last(
    spark, supplied_dir, name, column, descending
):
    actual = values(get_all_queries()[name](spark, supplied_dir), column)
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    assert actual[: len(sorted_non_null)] == sorted_non_null


def test_pivot_infers_years_and_averages_monthly_rates(spark):
    april_rows = [
        make_row_for_date("2021-04-01", attended=attended)
        for attended in (True, False, False)
    ]
    pivot_df = workbook.monthly_trend_pivot(
        make_appointments_df(spark, *april_rows, make_row_for_date("2021-02-01"))
    )
    assert pivot_df.columns == ["month", "appts_2021", "rev_2021", "att_rate_2021"]
    assert pivot_df.collect() == [
        ("February", 1, 500, 1),
        ("April", 3, 1500, 1 / 3),
        ("Grand Total", 4, 2000, 2 / 3),
    ]


def test_fully_paid_department_appears_in_only_one_leakage_report(spark):
    paid_df = make_appointments_df(spark, {})
    assert catalogue.revenue_leakage(paid_df).collect() == [("Mood Care", 0, 0, 0)]
    assert finance.leakage_by_department(paid_df).collect() == []


def test_ties_are_broken_by_name_ascending(spark):
    df = make_appointments_df(
        spark, *[{"therapist_name": name} for name in ("b", "a", "B", None)]
    )
    assert workbook.executive_summary(df).first().top_therapist == "B"
    assert values(staff.top_crisis_therapists(df, k=2), "therapist_name") == ["B", "a"]
    assert values(catalogue.top_therapists(df, min_sessions=1), "therapist") == [
        None,
        "B",
        "a",
    ]


def test_trend_is_null_without_workload_variance(spark):
    scores = [("a", 4.0), ("b", 4.0), ("b", 4.0), ("c", 5.0)]
    rows = [
        {"therapist_name": name, "satisfaction_score": score} for name, score in scores
    ]
    assert_same_rows(
        staff.workload_satisfaction_trend(make_appointments_df(spark, *rows)),
        [("Medium", 2, 0.0, 4.0, 1.0), ("High", 1, None, None, None)],
    )


def test_gap_of_exactly_90_days_does_not_split_episode(spark):
    df = make_appointments_df(
        spark,
        make_row_for_date("2024-01-01"),
        make_row_for_date("2024-03-31", attended=False),
        make_row_for_date("2024-03-31", attended=None, therapist_id="T2"),
        make_row_for_date("2024-06-30", attended=False),
        make_row_for_date("2024-06-30"),
    )
    episodes_df = journeys.care_episodes(df)
    assert_same_rows(
        episodes_df.select(
            "episode_no", "appointments", "therapists", "ended_with_no_show"
        ),
        [(1, 3, 2, True), (2, 2, 1, False)],
    )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), ["a", "b", "c"]),
        (
            Selection(years=["Both", 2023], cities=["All Cities", "Oskeldi"]),
            ["a", "b", "c"],
        ),
        (Selection(years=["2023"]), ["a"]),
        (Selection(years=[2024], cities=["Varnapet"]), ["b"]),
        (Selection(departments=["mood care"]), []),
    ],
)
def test_apply_filters(spark, selection, expected):
    null_city_row = {"patient_id": "c", "city": None}
    df = make_appointments_df(
        spark,
        make_row_for_date("2023-01-01", patient_id="a"),
        {"patient_id": "b"},
        null_city_row,
    )
    assert values(apply_filters(df, selection), "patient_id") == expected


def test_selection_with_no_matches_overwrites_dashboard(spark, awkward_dir, folder):
    df = clinic_data(spark, awkward_dir)
    assert not reports.refresh_dashboard(df, folder, Selection()).is_empty

    dashboard = reports.refresh_dashboard(df, folder, Selection(cities=["Nowhere"]))
    assert dashboard.is_empty
    assert dashboard.tables["city_summary"].isEmpty()
    pivot_df = dashboard.tables["financial_pivot"]
    export_df = read_export(
        spark, f"{folder}/dashboard/financial_pivot_csv", pivot_df.schema
    )
    assert values(export_df, "department") == ["Grand Total"]


@pytest.mark.parametrize("job", [reports.management_workbook, reports.insight_report])
def test_reports_raise_when_cleaned_table_is_missing(spark, folder, job):
    with pytest.raises(MissingInputError):
        job(spark, folder)


def test_filters_and_projection_are_pushed_down_to_scan(spark, folder):
    stored_df = write_cleaned(make_appointments_df(spark, {}), folder)
    report_df = workbook.city_summary(
        apply_filters(stored_df, Selection([2024], ["Varnapet"]))
    )
    plan = get_executed_plan(report_df)
    assert "= 2024)]" in plan.partition("PartitionFilters")[2]
    assert "EqualTo(city,Varnapet)" in plan
    assert "ReadSchema: struct<patient_id:string,city:string,revenue:double>" in plan


@pytest.mark.parametrize(
    "report",
    [
        workbook.referral_share,
        catalogue.patient_retention,
        finance.weekly_revenue,
        inject_defects,
    ],
)
def test_grand_total_does_not_rescan_raw_table(spark, supplied_dir, report):
    cleaned_df = cleaning.clean_appointments(
        read_table(spark, supplied_dir, "clinic_raw")
    )
    report_df = report(cleaned_df)
    assert "ReusedExchange" in get_executed_plan(
        report_df.select(F.hash(*report_df.columns))
    )
