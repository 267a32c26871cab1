"""Boundary-value tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions import bands, dates, formats, text
from tallyward.schemas import DOUBLE, INT, STRING
from tests.support import make_df

LOW_RATING_LABEL = "Needs Improvement"
INVALID_DATES = [
    None,
    "TBC",
    "31/02/2024",
    "29/02/2023",
    "7/3/24",
    "2024/03/05",
    "05-03-2024",
    "2024-03",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05T00",
    "0000-01-01",
    "12024-03-05",
]
VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "2024-3-4": date(2024, 3, 4),
    "03/04/2024": date(2024, 4, 3),
    "3/4/2024": date(2024, 4, 3),
}
FAST = "0-3 Days (Fast)"
STANDARD = "4-7 Days (Standard)"
DELAYED = "8+ Days (Delayed)"

CASES = [
    (dates.parse_date, STRING, VALID_DATES | dict.fromkeys(INVALID_DATES)),
    (dates.month_name, INT, {1: "January", 12: "December", None: None}),
    (dates.month_abbreviation, INT, {2: "Feb", None: None}),
    (dates.day_name, INT, {1: "Monday", 7: "Sunday", None: None}),
    (
        bands.age_group,
        INT,
        {5: "18-25", 25: "18-25", 26: "26-35", 55: "46-55", None: "56+"},
    ),
    (
        bands.wait_bucket,
        INT,
        {-1: FAST, 3: FAST, 4: STANDARD, 8: DELAYED, None: DELAYED},
    ),
    (
        bands.invoice_age_bucket,
        INT,
        {-5: "0-30", 31: "31-60", 91: "91+", None: "Undated"},
    ),
    (
        bands.report_band,
        DOUBLE,
        {2.99: LOW_RATING_LABEL, 3: "Medium", 4: "Medium", 4.01: "High", None: "N/A"},
    ),
    (
        bands.dashboard_band,
        DOUBLE,
        {0: None, 3.5: LOW_RATING_LABEL, 4.2: "Medium", 5: "High", 5.1: None},
    ),
    (bands.gauge_zone, DOUBLE, {2.9: "red", 3: "yellow", 4: "green", None: None}),
    (
        bands.mentions_crisis,
        STRING,
        {"EMERGENCY": True, "Post-crisis": True, "": False, None: False},
    ),
    (
        text.to_flag,
        STRING,
        {"1": True, "Yes": True, "True": True, "No": False, None: None},
    ),
    (
        text.strip_to_null,
        STRING,
        {"\ta  b\n": "a  b", "\N{EM SPACE}é": "é", " ": None, None: None},
    ),
    (
        formats.rupees,
        DOUBLE,
        {999: "₹999", 1234567.9: "₹12,34,567", -123: "₹-123", None: "₹0"},
    ),
    (formats.rupees, DOUBLE, {100000: "₹1,00,000", -12345: "₹-12,345", -0.5: "₹0"}),
    (
        formats.money,
        DOUBLE,
        {1234567.5: "INR 1,234,567.50", 0.125: "INR 0.12", 0.375: "INR 0.38"},
    ),
    (
        formats.percentage,
        DOUBLE,
        {85: "85.0%", 85.25: "85.2%", 85.35: "85.4%", None: None},
    ),
    (formats.grouped, INT, {0: "0", 12345: "12,345"}),
]


@pytest.mark.parametrize(
    "function, kind, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_column_expression(spark, function, kind, expected):
    input_df = make_df(
        spark, schemas.schema(value=kind), [[value] for value in expected]
    )
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )
