"""Test report tables on small synthetic datasets against hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyward import schemas
from tallyward.operators import (
    billing,
    finance,
    intake,
    integrity,
    journeys,
    quality,
    selection,
    staff,
    star,
)
from tallyward.operators.cleaning import clean_appointments
from tallyward.sources.storage import materialize
from tests.support import assert_same_rows, make_csv_line, make_df, make_raw_df

VISIT_COLUMNS = (
    "patient_id appointment_date therapist_id department city session_duration_mins attended "
    "session_fee payment_status satisfaction_score wait_time_days"
).split()
# 2024-01-01 is a Monday.
VISIT_ROWS = [
    ("P1", "2023-12-31", "T1", "Mood", "b", 60, True, 100, "Paid", 5, 1),
    ("P1", "2024-01-01", "T1", "Mood", "b", 30, False, 200, "Paid", None, 3),
    ("P1", "2024-01-22", "T1", "Sleep", "B", 90, True, 100, "Paid", 3, None),
    ("P2", "2023-12-04", "T2", "Sleep", None, 45, True, 400, "Pending", 1, 8),
    ("P2", "2024-02-05", "T2", None, "b", None, False, 50, "Waived", None, 4),
    (None, "2024-01-08", None, "Mood", "b", 60, None, 7, "Disputed", None, 4),
]


@pytest.fixture(scope="module")
def data(spark):
    raw_df = make_raw_df(
        spark, *[dict(zip(VISIT_COLUMNS, visit)) for visit in VISIT_ROWS]
    )
    return materialize(clean_appointments(raw_df))


@pytest.fixture(scope="module")
def tables(spark):
    def make_appointment(appointment_id, patient_id, clinician_id, day, status):
        return (
            appointment_id,
            patient_id,
            clinician_id,
            date(2024, 1, day),
            60,
            status,
            "Therapy",
        )

    def make_invoice(
        invoice_id, appointment_id, patient_id, raw_amounts, status, mode, billed_on
    ):
        amounts = [None if value is None else Decimal(value) for value in raw_amounts]
        return invoice_id, appointment_id, patient_id, *amounts, status, mode, billed_on

    rows = {
        "patients": [("P1",), ("P1", "registered again"), ("P2",), ("P3",)],
        "clinicians": [
            ("C1", "Dr. A", "Art"),
            ("C2", "Dr. B", "Art"),
            ("C3", "Dr. C", None),
        ],
        "appointments": [
            *[make_appointment("A1", "P1", "C2", 1, "Completed")] * 2,
            make_appointment("A2", "P1", "C1", 2, "Completed"),
            make_appointment("A3", "P1", "C2", 3, "No-show"),
            make_appointment("A4", "P2", "C2", 4, "Completed"),
            make_appointment("A5", "P9", None, 5, "Completed"),
        ],
        "billing": [
            *[
                make_invoice(
                    "I1",
                    "A1",
                    "P1",
                    (100, 10, 90),
                    "Pending",
                    "Card",
                    date(2024, 12, 1),
                )
            ]
            * 2,
            make_invoice(
                "I2", "A1", "P2", (30, None, 30), "Pending", "Card", date(2024, 11, 30)
            ),
            make_invoice(
                "I3", "A3", "P1", (50, 0, 49), "Paid", "Cash", date(2024, 1, 3)
            ),
            make_invoice("I4", "A8", None, (20, 0, None), "Pending", None, None),
            make_invoice(
                "I5", "A4", "P2", (10, 0, 10), "Paid", "Cash", date(2024, 1, 4)
            ),
        ],
        "feedback": [
            ("P1", 4, 2, "a"),
            ("P1", 4, 2, "a"),
            ("P1", 9, None, "b"),
            ("P2", 99, 7, ""),
        ],
    }
    return {name: make_df(spark, schemas.TABLES[name], rows[name]) for name in rows}


def test_retention_cohorts(data):
    assert_same_rows(
        journeys.retention_cohorts(data),
        [
            ("2023-12", 0, 2, 2, 1.0),
            ("2023-12", 1, 1, 2, 0.5),
            ("2023-12", 2, 1, 2, 0.5),
        ],
    )


def test_therapist_utilization(data):
    assert_same_rows(
        staff.therapist_utilization(data),
        [
            ("T1", date(2023, 12, 25), 1, 60, 60, 1.0, 1.0),
            ("T1", date(2024, 1, 1), 1, 30, 0, 0.0, 60 / 90),
            ("T1", date(2024, 1, 22), 1, 90, 90, 1.0, 90 / 120),
            ("T2", date(2023, 12, 4), 1, 45, 45, 1.0, 1.0),
            ("T2", date(2024, 2, 5), 1, 0, 0, None, None),
        ],
    )


def test_department_revenue_tree(data):
    assert_same_rows(
        staff.department_revenue_tree(data),
        [
            (False, "Mood", 300, 50),
            (False, "Sleep", 100, 100),
            (True, "Departments", 400, 62.5),
        ],
    )


def test_filter_options(data):
    options = {
        "year": ["2023", "2024"],
        "city": ["B", "b"],
        "department": ["Mood", "Sleep"],
    }
    expected = [
        (name, v, i)
        for name, values in options.items()
        for i, v in enumerate(values, 1)
    ]
    assert_same_rows(selection.filter_options(data), expected)


def test_revenue_waterfall(data):
    assert_same_rows(
        finance.revenue_waterfall(data),
        [
            (1, "Total Billed", "relative", 857),
            (2, "Pending", "relative", -400),
            (3, "Waived", "relative", -50),
            (4, "Net Collected", "total", 400),
        ],
    )


def test_key_violations(tables):
    assert_same_rows(
        integrity.find_key_violations(tables),
        [
            ("patients", "patient_id", "primary", 1, 2),
            ("clinicians", "clinician_id", "primary", 0, 0),
            ("appointments", "appointment_id", "primary", 1, 2),
            ("billing", "invoice_id", "primary", 1, 2),
            ("appointments", "patient_id", "foreign", 1, 1),
            ("appointments", "clinician_id", "foreign", 0, 0),
            ("billing", "appointment_id", "foreign", 1, 1),
            ("billing", "patient_id", "foreign", 0, 0),
        ],
    )


def test_billing_reconciliation(tables):
    assert_same_rows(
        integrity.billing_reconciliation(tables["appointments"], tables["billing"]),
        [
            ("unbilled", "A2", None),
            ("unbilled", "A5", None),
            ("billed_twice", "A1", "I1"),
            ("billed_twice", "A1", "I2"),
            ("patient_mismatch", "A1", "I2"),
            ("not_completed", "A3", "I3"),
            ("amount_mismatch", "A3", "I3"),
            ("unknown_appointment", "A8", "I4"),
            ("amount_mismatch", "A8", "I4"),
        ],
    )


def test_patient_summary(tables):
    table_names = ("patients", "appointments", "billing", "feedback")
    assert_same_rows(
        star.patient_summary(**{name: tables[name] for name in table_names}),
        [
            ("P1", 3, 2, 1, date(2024, 1, 1), date(2024, 1, 3), 139, 90, 6.5, 2),
            ("P2", 1, 1, 0, date(2024, 1, 4), date(2024, 1, 4), 40, 30, None, 7),
            ("P3", 0, 0, 0, None, None, 0, 0, None, None),
        ],
    )


def test_clinician_outcomes(tables):
    table_names = ("clinicians", "appointments", "feedback")
    assert_same_rows(
        star.clinician_outcomes(**{name: tables[name] for name in table_names}),
        [
            (
                "C1",
                "Dr. A",
                "Art",
                1,
                1,
                6.5,
                2,
            ),  # Ties with C2 because A1 is deduplicated.
            ("C2", "Dr. B", "Art", 1, 0, None, 7),
            ("C3", "Dr. C", None, 0, 0, None, None),
        ],
    )


def test_receivables_ageing(tables):
    assert_same_rows(
        billing.receivables_ageing(tables["billing"], date(2024, 12, 31)),
        [
            ("Card", "0-30", 1, 90, 0.75),
            ("Card", "31-60", 1, 30, 0.25),
            (None, "Undated", 1, 0, None),
        ],
    )


def test_file_quality(spark):
    files = {
        "good.csv": [
            intake.HEADER,
            make_csv_line(
                appointment_date="2/1/2024", session_fee="-5", therapist_name="NA"
            ),
            make_csv_line(patient_age="101", attended="False", session_fee="-5"),
            "cut,short",
        ],
        "headless.csv": [make_csv_line(), make_csv_line(patient_age="1")],
    }
    lines = [
        (name, i, None, line) for name in files for i, line in enumerate(files[name], 1)
    ]
    assert_same_rows(
        intake.summarize_file_quality(make_df(spark, schemas.UPLOADED_LINES, lines)),
        [
            ("good.csv", True, 3, 2, 1, 1, 2, 1, 1, 1),
            ("headless.csv", False, 1, 0, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_label_variants(spark):
    statuses = ["Paid", "Paid", "Paid", "paid", "paid", "Paid\t", "Pending", None]
    raw_df = make_raw_df(spark, *[{"payment_status": status} for status in statuses])
    assert_same_rows(
        quality.label_variants(raw_df),
        [
            ("payment_status", "paid", "Paid", 2),
            ("payment_status", "Paid\t", "Paid", 1),
        ],
    )


def test_fee_outliers(spark):
    raw_df = make_raw_df(
        spark, *[{"session_fee": fee} for fee in (-9000, 50, 90, 100, 500, 501)]
    )
    assert_same_rows(
        quality.fee_outliers(raw_df).select("session_fee", "median_fee"), [(501, 100)]
    )


def test_therapist_name_conflicts(spark):
    pairs = [
        ("T1", "A"),
        ("T1", "A"),
        ("T1", "B"),
        ("T2", "B"),
        ("T3", "C"),
        ("T3", None),
    ]
    raw_df = make_raw_df(
        spark, *[{"therapist_id": i, "therapist_name": name} for i, name in pairs]
    )
    assert_same_rows(
        quality.therapist_name_conflicts(raw_df),
        [("T1", "A", 2, 2, 1), ("T1", "B", 1, 2, 2), ("T2", "B", 1, 1, 2)],
    )
