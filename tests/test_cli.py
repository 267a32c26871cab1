"""End-to-end tests for the CLI commands, excluding the two refresh commands."""

import csv
from pathlib import Path

import pytest

from tallyward import cli
from tallyward.plans.cleaning import load_cleaned
from tallyward.queries.statements import statement
from tallyward.sources.tables import read_output_table, get_table_path
from tallyward.streaming.kpis import KpiTable
from tests.support import (
    VALID_ROW,
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0, **options):
        option_args = [
            arg for name, value in options.items() for arg in (f"--{name}", value)
        ]
        assert cli.main([*args, *option_args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def row_count(data_dir, query_name):
    return len(create_duckdb_connection(data_dir).sql(statement(query_name)).fetchall())


def test_queries_can_be_listed_and_written(run, spark, awkward_dir, folder):
    assert "monthly_billing" in run("list")
    run("query", "monthly_billing", tables=awkward_dir, output=folder)
    assert_matches_sql(
        read_output_table(spark, folder), statement("monthly_billing"), awkward_dir
    )


def test_clean_with_no_csv_flag_skips_csv_export(run, awkward_dir, folder):
    output = run(
        "clean",
        "--no-csv",
        raw=get_table_path(awkward_dir, "clinic_raw"),
        folder=folder,
    )
    assert f"{row_count(awkward_dir, 'clean_appointments')} cleaned" in output
    assert not list(Path(folder).rglob("*.csv"))


def test_clean_reads_csv_with_reordered_and_extra_columns(run, spark, tmp_path, folder):
    row_overrides = [
        {"session_fee": -1, "referral_source": 'A "note",\nover two lines'},
        {},
        {},
    ]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, ["remark", *reversed(VALID_ROW)])
        writer.writeheader()
        writer.writerows(VALID_ROW | overrides for overrides in row_overrides)
    run("clean", "--no-csv", raw=file.name, folder=folder)
    assert_same_rows(
        load_cleaned(spark, folder).select(
            "patient_id", "session_fee", "referral_source"
        ),
        [
            ("P1", 500, row_overrides[0]["referral_source"]),
            ("P1", 500, "Family doctor"),
        ],
    )


def test_reports_read_incrementally_cleaned_table(run, awkward_dir, folder):
    run(
        "add-delivery",
        raw=get_table_path(awkward_dir, "clinic_raw"),
        name="first",
        folder=folder,
    )
    run("reports", folder=folder, format="csv")
    (summary_path,) = Path(folder).glob("workbook/executive_summary/*.csv")
    appointment_count = summary_path.read_text().splitlines()[1].split(",")[0]
    assert int(appointment_count) == row_count(awkward_dir, "clean_appointments")


def test_invoices_are_issued_and_merged(run, awkward_dir, folder):
    output = run("bill", tables=awkward_dir, name="first", folder=folder)
    assert f"{row_count(awkward_dir, 'derive_invoices')} invoices" in output

    billing_path, updates_path = (
        get_table_path(awkward_dir, name) for name in ("billing", "billing_updates")
    )
    output = run(
        "merge-invoices",
        billing=billing_path,
        updates=updates_path,
        name="all",
        folder=folder,
    )
    assert f"{row_count(awkward_dir, 'merge_billing_updates')} current" in output


def test_stream_processes_available_files_and_terminates(
    run, spark, awkward_dir, folder
):
    run("stream", "kpis", tables=awkward_dir, folder=folder)
    assert KpiTable(spark, folder).read().count() == row_count(
        awkward_dir, "stream_monthly_kpis"
    )


def test_invalid_input_exits_with_error_message(run, folder):
    assert "Cannot find table clinic_raw" in run(
        "clean", raw=folder, folder=folder, status=1
    )
    assert "clinic_data" in run(
        "sql", "SELECT * FROM clinic_data.absent", folder=folder, status=1
    )
    with pytest.raises(SystemExit):
        run("dashboard", folder=folder, years="soon")
