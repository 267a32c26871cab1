"""Tests for validation of uploaded CSV lines. The malformed lines here are synthetic."""

import gzip
import re

from tallyward import schemas
from tallyward.operators.export import bi_flat_export
from tallyward.operators.intake import HEADER, parse_lines
from tallyward.plans.intake import ingest_uploads, with_outcome
from tallyward.queries.inputs import clinic_data
from tallyward.sources.tables import read_table
from tallyward.sources.uploads import fingerprint_files, read_uploaded_lines
from tests.support import (
    VALID_ROW,
    assert_same_rows,
    make_csv_line,
    get_explain_output,
    make_df,
    settings,
)

JIT_LIMIT_BYTES = 8000
LONG_NOTE = 'a "quoted", ' * 20_000
ACCEPTED_CASES = [
    ({}, {}),
    ({"patient_age": "34.0", "attended": "yES"}, {"patient_age": 34}),
    (
        {"attended": "0", "session_fee": '"-1.25"'},
        {"attended": False, "session_fee": -1.25},
    ),
    ({"city": '"NA"', "patient_age": ""}, {"city": None, "patient_age": None}),
    ({"city": " na "}, {"city": " na "}),
    ({"city": '"' + LONG_NOTE.replace('"', '""') + '"'}, {"city": LONG_NOTE}),
]
REJECTED_CASES = [
    (None, "missing_text"),
    ("", "wrong_field_count"),
    (make_csv_line() + ",", "wrong_field_count"),
    (make_csv_line(city='"open'), "broken_quotes"),
    (make_csv_line(city='in"side'), "broken_quotes"),
    (HEADER, "bad_patient_age"),
    (make_csv_line(patient_age="34.5"), "bad_patient_age"),
    (make_csv_line(wait_time_days="1234567890"), "bad_wait_time_days"),
    (make_csv_line(session_fee="1e3"), "bad_session_fee"),
    (make_csv_line(attended="y"), "bad_attended"),
]


def test_every_line_is_accepted_or_quarantined_with_reason(spark, folder):
    texts = [
        HEADER,
        *[make_csv_line(**raw_fields) for raw_fields, _ in ACCEPTED_CASES],
        *[text for text, _ in REJECTED_CASES],
    ]
    lines = [
        ("good.csv", line_no, None, text) for line_no, text in enumerate(texts, start=1)
    ]
    lines += [("short.csv", 1, None, HEADER.rpartition(",")[0])]
    lines += [
        (name, 2, None, make_csv_line()) for name in ("short.csv", "headless.csv")
    ]

    result = ingest_uploads(make_df(spark, schemas.UPLOADED_LINES, lines), folder)

    expected_rows = [
        (VALID_ROW | parsed_fields).values() for _, parsed_fields in ACCEPTED_CASES
    ]
    assert_same_rows(
        result.accepted,
        [("good.csv", n, *row) for n, row in enumerate(expected_rows, 2)],
    )
    rejected_lines = enumerate(REJECTED_CASES, start=2 + len(ACCEPTED_CASES))
    assert_same_rows(
        result.quarantined,
        [
            ("good.csv", line_no, reason, text)
            for line_no, (text, reason) in rejected_lines
        ]
        + [
            (name, 2, "bad_header", make_csv_line())
            for name in ("short.csv", "headless.csv")
        ],
    )


def test_line_numbers_are_preserved_when_file_is_split_across_partitions(
    spark, tmp_path
):
    texts = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 400)]
    (tmp_path / "ward 1+2.csv").write_text("\n".join(texts) + "\n")
    (tmp_path / "windows.csv").write_bytes(
        ("\r\n".join(texts) + "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(("\n".join(texts) + "\n").encode())
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        lines = read_uploaded_lines(spark, str(tmp_path)).collect()

    assert_same_rows(
        [
            (line.file_name.rpartition("/")[2], line.line_no, line.line_text)
            for line in lines
        ],
        [
            (file.name, *line)
            for file in tmp_path.iterdir()
            for line in enumerate(texts, start=1)
        ],
    )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one")
    original_fingerprint = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.csv").write_text("one more")
    assert fingerprint_files(spark, str(tmp_path)) != original_fingerprint


def test_parse_and_export_codegen_stays_under_jit_limit(spark, awkward_dir):
    parsed_df = parse_lines(read_table(spark, awkward_dir, "clinic_csv_lines"))
    export_df = bi_flat_export(clinic_data(spark, awkward_dir))
    for df in (with_outcome(parsed_df), parsed_df.filter("reason IS NULL"), export_df):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
