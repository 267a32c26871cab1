"""Tests for the cleaning rules, using hand-computed results, and for the cleaning job."""

import random
import statistics
from collections import Counter
from datetime import date

import pytest

from tallyward import schemas
from tallyward.errors import MissingInputError, SchemaError, UnreadableDateError
from tallyward.operators import catalogue, cleaning, features, finance, staff
from tallyward.operators.totals import compute_exact_medians
from tallyward.plans.cleaning import (
    CLEANED_CSV,
    DATE_QUARANTINE_TABLE,
    load_cleaned,
    run_cleaning,
)
from tallyward.queries.statements import statement
from tallyward.sources.csv import read_export
from tallyward.sources.storage import materialize
from tallyward.sources.tables import read_output_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_explain_output,
    make_df,
    make_raw_df,
    values,
)

SAMPLE_COLUMNS = (
    "patient_id appointment_date therapist_name therapist_id appointment_type patient_age "
    "attended session_fee payment_status satisfaction_score wait_time_days"
).split()
SAMPLE_ROWS = [
    ("P1", "2023-01-01", "Dr. A", "T1", "Follow-up", 25, True, 500, "Paid", 4, 3),
    ("P1", "2023-01-01", "Dr. A", "T1", "Follow-up", 25, True, 500, "Paid", 4, 3),
    ("P1", "01/01/2023", "Dr. A", "T1", "Follow-up", 25, True, 500, "Paid", 4, 3),
    ("P2", "03/04/2024", None, "T1", "Follow-up", 26, True, -700, "Paid", 5, 4),
    ("P3", "2024-06-15", "Dr. B", "T2", "Follow-up", 101, True, 601, "Pending", 3, 7),
    ("P4", "2024-12-30", None, "T2", "Follow-up", 100, False, 700, "Paid", 2, 8),
    ("P5", "2024-01-02", "Dr. A", "T1", "Follow-up", 5, True, 800, "Waived", None, 0),
    (
        "P6",
        "2024-02-29",
        "Dr. A",
        "T1",
        "Crisis Intervention",
        56,
        True,
        -1200,
        "Pending",
        3,
        21,
    ),
    ("P7", "2024-03-09", "Dr. A", "T1", "Group Session", 4, True, 300, "Paid", 1, 1),
    (
        "P8",
        "2024-01-03",
        "Dr. A",
        "T1",
        "Group Session",
        45,
        True,
        400,
        "Pending",
        4,
        7,
    ),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, *[dict(zip(SAMPLE_COLUMNS, row)) for row in SAMPLE_ROWS])


@pytest.fixture(scope="module")
def cleaned(raw):
    return materialize(cleaning.clean_appointments(raw))


def test_rules_apply_in_order(cleaned):
    columns = ["patient_id", "appointment_date", "therapist_name", "session_fee"]
    assert_same_rows(
        cleaned.select(*columns, "satisfaction_score"),
        [
            ("P1", date(2023, 1, 1), "Dr. A", 500.0, 4.0),
            (
                "P1",
                date(2023, 1, 1),
                "Dr. A",
                500.0,
                4.0,
            ),  # Not deduplicated: raw date format differs.
            (
                "P2",
                date(2024, 4, 3),
                "Dr. A",
                550.5,
                5.0,
            ),  # The median includes rows dropped later.
            (
                "P4",
                date(2024, 12, 30),
                None,
                700.0,
                None,
            ),  # Names are not filled from dropped rows.
            ("P5", date(2024, 1, 2), "Dr. A", 800.0, None),
            (
                "P6",
                date(2024, 2, 29),
                "Dr. A",
                0.0,
                3.0,
            ),  # No valid fee of this type to impute from.
            ("P8", date(2024, 1, 3), "Dr. A", 400.0, 4.0),
        ],
    )


def test_audit_counts_reconcile(raw, cleaned):
    assert dict(cleaning.cleaning_audit(raw, cleaned).collect()) == {
        "rows_before": 10,
        "unreadable_dates": 0,
        "slash_dates": 2,
        "negative_fees": 2,
        "invalid_ages": 2,
        "missing_names": 2,
        "invalid_scores": 1,
        "duplicate_rows": 1,
        "rows_after": 7,
        "rows_dropped": 3,
    }


def test_reports_on_sample_rows(cleaned):
    assert_same_rows(
        catalogue.department_performance(cleaned), [("Mood Care", 5, 1250.5)]
    )
    assert_same_rows(
        catalogue.patient_retention(cleaned),
        [
            (catalogue.SINGLE_VISIT_LABEL, 5, 83.33),
            (catalogue.RETURNING_PATIENT_LABEL, 1, 16.67),
        ],
    )
    assert_same_rows(
        staff.therapist_scorecard(cleaned),
        [("Dr. A", 6, 100.0, 4.0, 1550.5, 1, "Medium")],
    )
    assert finance.financial_kpis(cleaned).first()[:3] == (2250.5, 1200, 3450.5)


def test_weekly_revenue_at_year_boundary(cleaned):
    def get_revenue(**options):
        rows = finance.weekly_revenue(cleaned, **options).collect()
        return {(row.year, row.week_num): row.revenue for row in rows}

    within_year = {(2024, 9): 0, (2024, 14): 550.5}
    assert get_revenue() == {(2023, 52): 1000, (2024, 1): 700, **within_year}
    assert get_revenue(iso_year=True) == {
        (2022, 52): 1000,
        (2024, 1): 0,
        (2025, 1): 700,
        **within_year,
    }


def test_fee_imputation_with_null_type_and_nan_or_zero_fees(spark):
    rows = [
        (None, -1),
        (None, 9),
        ("unknown", -1),
        ("unknown", float("nan")),
        ("free", -1),
    ]
    overrides = [
        {"appointment_type": appt_type, "session_fee": fee}
        for appt_type, fee in [*rows, ("free", 0)]
    ]
    imputed_df = cleaning.impute_negative_fees(make_raw_df(spark, *overrides))
    assert_same_rows(
        imputed_df.select("appointment_type", "session_fee"),
        [
            (None, 0),
            (None, 9),
            ("unknown", None),
            ("unknown", None),
            ("free", 0),
            ("free", 0),
        ],
    )


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(1)
    groups = {
        f"{size} {spread}": [1000 + rng.randint(-40, 40) * spread for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 500)
        for spread in (0, 1e-9, 1e-3, 1, 100)
    }
    weighted_rows = [
        (key, *pair)
        for key, samples in groups.items()
        for pair in Counter(samples).items()
    ]
    null_rows = [(key, None, 50) for key in groups]
    schema = schemas.schema(
        key=schemas.STRING, value=schemas.DOUBLE, weight=schemas.LONG
    )
    medians_df = compute_exact_medians(
        make_df(spark, schema, weighted_rows + null_rows), *schema.names
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_fill_names_uses_max_name_unless_order_by_is_given(spark):
    names = ["Dr. Z", "Dr. B", None]
    raw_df = make_raw_df(
        spark, *[{"therapist_name": n, "patient_age": i} for i, n in enumerate(names)]
    )

    def get_filled_name(**options):
        filled_df = cleaning.fill_names_by_id(raw_df, **options).filter(
            "patient_age = 2"
        )
        return filled_df.first().therapist_name

    assert (get_filled_name(), get_filled_name(order_by=["patient_age"])) == (
        "Dr. Z",
        "Dr. B",
    )


def test_cleaning_matches_sql_without_broadcast_joins(spark, awkward_dir, no_broadcast):
    cleaned_df = cleaning.clean_appointments(
        read_table(spark, awkward_dir, "clinic_raw")
    )
    assert get_explain_output(cleaned_df, "formatted").count("clinic_raw.parquet") == 1
    assert_matches_sql(cleaned_df, statement("clean_appointments"), awkward_dir)


def test_rows_are_shuffled_once_and_never_sorted(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "clinic_raw")
    plan = get_explain_output(cleaning.clean_appointments(raw_df), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan
    pre_sort_plan = get_explain_output(
        cleaning.donor_names(raw_df), "simple"
    ).rpartition("Sort")[2]
    assert "HashAggregate" in pre_sort_plan


def test_raw_table_is_scanned_twice_with_one_date_parse_per_scan(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_explain_output(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    raw_df = read_table(spark, awkward_dir, "clinic_raw")
    materialize_spy(
        catalogue.department_performance(cleaning.clean_appointments(raw_df))
    )
    materialize_spy(cleaning.cleaning_audit(raw_df))
    assert [plan.count("clinic_raw.parquet") for plan in plans] == [1] * 4
    assert [plan.count("regexp_replace") for plan in plans] == [1] * 4


def test_null_date_yields_null_calendar_columns(spark):
    dates_df = make_df(spark, schemas.schema(appointment_date=schemas.DATE), [[None]])
    calendar_df = features.add_dashboard_calendar(
        features.add_calendar(materialize(dates_df))
    )
    assert set(calendar_df.first()) == {None}


def test_strict_mode_error_includes_unparseable_date(spark):
    with pytest.raises(Exception, match="Unreadable appointment_date: TBC"):
        cleaning.normalize_dates(
            make_raw_df(spark, {"appointment_date": "TBC"}), strict=True
        ).count()


def test_job_quarantines_bad_dates_and_overwrites_only_on_success(spark, raw, folder):
    run_cleaning(raw, folder, strict=True)
    bad_date_df = make_raw_df(spark, {}, {"appointment_date": "31/02/2024"})
    with pytest.raises(UnreadableDateError, match="1 rows"):
        run_cleaning(bad_date_df, folder, strict=True)
    assert load_cleaned(spark, folder).count() == 7

    cleaned_df = run_cleaning(bad_date_df, folder)
    assert values(cleaned_df, "appointment_date") == [date(2024, 1, 2)]
    assert_same_rows(
        read_export(spark, f"{folder}/{CLEANED_CSV}", schemas.CLINIC_DATA), cleaned_df
    )
    quarantine_df = read_output_table(spark, f"{folder}/{DATE_QUARANTINE_TABLE}")
    assert values(quarantine_df, "appointment_date") == ["31/02/2024"]


def test_error_names_missing_table_or_columns(spark, raw, folder):
    with pytest.raises(SchemaError, match="city, attended"):
        run_cleaning(raw.drop("city", "attended"), folder)
    with pytest.raises(MissingInputError, match="clinic_raw"):
        read_table(spark, folder, "clinic_raw")
    with pytest.raises(MissingInputError, match="clean_appointments"):
        load_cleaned(spark, folder)
