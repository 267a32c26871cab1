"""End-to-end tests of the refresh jobs on real CSV files, using the CLI where possible."""

from pathlib import Path

import pytest

from tallyward import cli, schemas
from tallyward.operators.intake import HEADER
from tallyward.plans import reports
from tallyward.plans.refresh import RefreshPipeline
from tallyward.sources.csv import write_csv
from tallyward.sources.extracts import get_extract_path
from tallyward.sources.tables import read_output_table
from tests.support import assert_same_rows, make_csv_line, make_df


def test_refresh_resumes_after_failure(spark, tmp_path, folder, monkeypatch, capsys):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    files = {
        "a.csv": [
            make_csv_line(therapist_name="Dr. Z"),
            "cut,short",
            make_csv_line(appointment_date="TBC"),
        ],
        "b.csv": [
            make_csv_line(patient_id="P2"),
            make_csv_line(patient_id="P3", therapist_name=""),
        ],
    }
    for name, lines in files.items():
        (uploads_dir / name).write_text("\n".join([HEADER, *lines]))

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    pipeline = RefreshPipeline(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "management_workbook", raise_interrupted)
        pipeline.from_files(str(uploads_dir))
    assert pipeline.last_outcome("workbook").status == "failed"

    outcomes = {
        outcome.stage: outcome for outcome in pipeline.from_files(str(uploads_dir))
    }
    assert (outcomes["clean"].status, outcomes["workbook"].status) == (
        "skipped",
        "done",
    )
    assert outcomes["ingest"].row_counts == {"accepted": 4, "quarantined": 1}
    assert outcomes["clean"].row_counts == {
        "clean_appointments": 3,
        "unreadable_dates": 1,
    }
    tables = pipeline.tables()
    assert len(tables) == 12
    assert_same_rows(
        tables["clean_appointments"].select("patient_id", "therapist_name"),
        [("P1", "Dr. Z"), ("P2", "Dr. A"), ("P3", "Dr. A")],
    )
    assert {outcome.status for outcome in pipeline.from_files(str(uploads_dir))} == {
        "skipped"
    }
    Path(folder, "insight_report", "_SUCCESS").unlink()
    assert [
        o.stage for o in pipeline.from_files(str(uploads_dir)) if o.status == "done"
    ] == ["insights"]

    (uploads_dir / "c.csv").write_text(
        "\n".join([HEADER, make_csv_line(patient_id="P4")])
    )
    assert cli.main(["refresh", "--uploads", str(uploads_dir), "--folder", folder]) == 0
    stdout = capsys.readouterr().out
    assert "skipped" not in stdout
    assert "clean_appointments=4" in stdout

    assert (
        cli.main(["sql", "--folder", folder, "SELECT max(patient_id) FROM clinic_data"])
        == 0
    )
    assert "P4" in capsys.readouterr().out


def test_single_stage_fails_when_input_is_missing(spark, tmp_path, folder, capsys):
    options = ["--uploads", str(tmp_path), "--folder", folder]
    assert cli.main(["refresh", *options, "--stage", "insights"]) == 1
    assert "No complete table" in capsys.readouterr().err


def test_star_refresh_from_extracts(spark, awkward, tmp_path, folder, capsys):
    for name, schema in schemas.STAR_TABLES.items():
        write_csv(
            make_df(spark, schema, awkward[name]).coalesce(2),
            get_extract_path(tmp_path, name),
        )
    assert (
        cli.main(["star-refresh", "--extracts", str(tmp_path), "--folder", folder]) == 0
    )

    assert capsys.readouterr().out.count("foreign") == 4
    assert spark.table("feedback").count() == len(awkward["feedback"])
    insights = read_output_table(spark, f"{folder}/star_insight_report").first()
    assert (
        insights.total_appointments
        == read_output_table(spark, f"{folder}/master").count()
    )
    assert insights.total_appointments >= len(awkward["appointments"])
