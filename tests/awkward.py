"""Generate small input tables with edge-case values for each column type.

All names, comments and corrupted lines are synthetic test data.
"""

import csv
import datetime
import io
import random
from decimal import Decimal

from tallyward import schemas
from tallyward.operators.intake import HEADER

NAN = float("nan")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "nan",
    "Grand Total",
    "Departments",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\n",
    "\N{NO-BREAK SPACE}padded\N{IDEOGRAPHIC SPACE}",
    "#hash",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{SLIGHTLY SMILING FACE}",
]
EDGE_CASE_DATES = [
    None,
    "",
    "TBC",
    "31/02/2024",
    "29/02/2023",
    "7/3/24",
    "2024/03/05",
    "05-03-2024",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05 10:00",
    "2024-03",
    "0000-01-01",
    "1500-03-01",
    "2021-6-7",
    "2023-01-01",
    "30/12/2024",
]
EDGE_CASE_FIELDS = [
    "NA",
    "None",
    '""',
    '"NULL"',
    "34.0",
    "34.00",
    "-0",
    "+3",
    " 3",
    "1234567890",
    "1e3",
    ".5",
    "YES",
    "y",
    '"7"',
    '"open',
    'in"side',
    '"closed"early',
    '"a,b"',
    "one,more",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
START_DATE = datetime.date(2023, 1, 1)


class _RandomDataGenerator(random.Random):
    def mostly(self, values, edge_cases=(None,), edge_case_rate=0.15):
        return self.choice(edge_cases if self.random() < edge_case_rate else values)

    def label(self, *values):
        return self.mostly(
            values,
            [*EDGE_CASE_TEXTS, values[0].lower(), values[0] + " ", "\t" + values[0]],
        )

    def key(self, prefix, count, edge_cases=(None, "", "unknown")):
        """Return a random ID, skewed so that the first ID is a hot key."""
        return self.mostly(
            [f"{prefix}{self.mostly(range(count), [0], 0.33)}"], edge_cases, 0.06
        )

    def day(self):
        return START_DATE + datetime.timedelta(self.randrange(731))

    def moment(self):
        return datetime.datetime(
            2024, self.choice([6, 7, 8]), 1, tzinfo=datetime.timezone.utc
        )

    def money(self):
        return self.mostly(
            [Decimal(n) for n in ("0", "10", "140", "150", "-20.50", "0.01")]
        )

    def with_repeats(self, rows):
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 8), len(rows) * 9 // 8
        )


def _generate_raw_row(rng: _RandomDataGenerator) -> list:
    day = rng.day()
    date_strings = [f"{day}"] * 4 + [
        f"{day:%d/%m/%Y}",
        f"{day.day}/{day.month}/{day.year}",
    ]
    session_type = rng.label(
        "Crisis Intervention", "Follow-up", "EMERGENCY visit", "Reversal", "Unpriced"
    )
    fees = {"Reversal": [-5.0, -9.0], "Unpriced": [None, NAN, -7.0]}.get(session_type)
    therapist_id = rng.key("T", 14)
    return [
        rng.key("P", 260),
        rng.mostly(date_strings, EDGE_CASE_DATES),
        None if therapist_id == "T3" else rng.label(f"Dr. {therapist_id}"),
        therapist_id,
        rng.label("Mood Care", "Trauma Care"),
        session_type,
        rng.mostly([5, 25, 26, 35, 36, 45, 46, 55, 56, 100], [None, 4, 101, -1]),
        rng.label("Female", "Male"),
        rng.label("Varnapet", "Oskeldi", "Fenwarra"),
        rng.mostly([30, 60], [None, 0]),
        rng.mostly([True, True, True, False]),
        (
            rng.choice(fees)
            if fees
            else rng.mostly([rng.randrange(999999) / 4], [NAN, 0.0, -1.0])
        ),
        rng.label("Paid", "Pending", "Waived", "Disputed"),
        rng.mostly([2.0, 3.0, 4.0, 5.0, 5.0], [None, NAN, 0.0, 7.5]),
        rng.mostly([0, 3, 4, 7, 8], [None, -1, 400]),
        rng.label("Family doctor", "Web listing"),
    ]


def _generate_csv_line(rng: _RandomDataGenerator, row: list) -> str | None:
    def to_csv_field(value) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow([value])
        return buffer.getvalue()

    line = ",".join(
        rng.mostly([to_csv_field(value)], EDGE_CASE_FIELDS, 0.03) for value in row
    )
    return rng.mostly([line], [None, "", HEADER, line[:30], line + ","], 0.05)


def _generate_uploads(rng: _RandomDataGenerator, raw_rows: list[list]) -> list[list]:
    headers = [HEADER] * 4 + [HEADER.upper(), HEADER + " ", None]
    lines = [[f"file{n}.csv", 1, rng.moment(), text] for n, text in enumerate(headers)]
    lines.append(["only_header.csv", 1, rng.moment(), HEADER])
    for line_no in range(2, 700):
        row = rng.mostly([_generate_raw_row(rng)], raw_rows[:40])
        file_name = f"file{rng.randrange(len(headers) + 1)}.csv"
        lines.append([file_name, line_no, rng.moment(), _generate_csv_line(rng, row)])
    return lines


def _generate_invoice(
    rng: _RandomDataGenerator, invoice_id: str, appointments: list[list]
) -> list:
    appointment_id, patient_id, _, appointment_date, *_ = rng.choice(appointments)
    delay = datetime.timedelta(rng.choice([-1, 0, 0, 7, 8]))
    return [
        invoice_id,
        rng.mostly([appointment_id], [None, "unknown"]),
        rng.mostly([patient_id], [None, "P1"]),
        rng.money(),
        rng.money(),
        rng.money(),
        rng.label("Pending", "Paid"),
        rng.label("Cash", "Card"),
        rng.mostly([(appointment_date or START_DATE) + delay]),
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[list]]:
    rng = _RandomDataGenerator(seed)
    raw_rows = rng.with_repeats([_generate_raw_row(rng) for _ in range(1200)])
    patients = [
        [
            f"P{rng.randrange(70)}",
            rng.label("Ann", "Bo"),
            rng.mostly(range(90)),
            rng.label("Female", "Male"),
            rng.label("Town"),
            rng.label("State plan", "Uninsured"),
            rng.mostly([rng.day()]),
        ]
        for _ in range(70)
    ]
    clinicians = [
        [
            f"C{n}",
            rng.label("Dr. X", "Dr. Y"),
            rng.label("Art"),
            rng.label("MSc"),
            n,
            rng.day(),
        ]
        for n in range(15)
    ]
    appointments = [
        [
            f"A{n}",
            rng.key("P", 60),
            rng.key("C", 12),
            rng.mostly([rng.day()]),
            rng.mostly([30, 60]),
            rng.label("Completed", "Completed", "Completed", "No-show", "Cancelled"),
            rng.label(
                "Therapy", "Diagnosis", "Follow-up", "Consultation", "Home Visit"
            ),
        ]
        for n in range(400)
    ]
    updates = [
        [
            n,
            rng.moment(),
            rng.random() < 0.2,
            *_generate_invoice(rng, f"I{n % 90 * 4}", appointments),
        ]
        for n in rng.sample(range(600), 250)
    ]
    ratings = [None, 0, 1, 5, 10, 99]
    feedback = [
        [
            rng.key("P", 60),
            rng.choice(ratings),
            rng.choice(ratings),
            rng.choice(EDGE_CASE_TEXTS),
        ]
        for _ in range(120)
    ]
    return {
        "clinic_raw": raw_rows,
        "clinic_csv_lines": _generate_uploads(rng, raw_rows),
        "patients": rng.with_repeats(patients),
        "clinicians": clinicians,
        "appointments": rng.with_repeats(appointments),
        "billing": rng.with_repeats(
            [_generate_invoice(rng, f"I{n}", appointments) for n in range(300)]
        ),
        "billing_updates": rng.with_repeats(updates),
        "fee_adjustments": [
            [f"A{n}", rng.money(), rng.money()] for n in range(0, 450, 2)
        ],
        "feedback": [*rng.with_repeats(feedback), [None] * len(schemas.FEEDBACK)],
    }
