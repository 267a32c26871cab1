"""Test that each stream matches the batch result after several micro-batches and a crash."""

from pathlib import Path

import pytest

from tallyward import schemas
from tallyward.errors import StorageError
from tallyward.queries.statements import statement
from tallyward.sources.tables import read_table, get_table_path
from tallyward.streaming import balances, feeds, intake, kpis, unbilled
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    create_duckdb_connection,
    values,
    write_parquet,
)

NUM_BATCHES = 3


@pytest.fixture
def run_in_deliveries(spark, awkward, tmp_path, folder):
    """Stream tables in batches, deleting the second batch's commit markers to force a replay."""

    def run(tables, start_query, marker_patterns=()):
        for batch_id in range(NUM_BATCHES):
            for table in tables:
                rows = awkward[table][batch_id::NUM_BATCHES]
                write_parquet(
                    tmp_path / table / f"{batch_id}.parquet",
                    schemas.TABLES[table],
                    rows,
                )
            streams = [
                feeds.read_file_stream(spark, str(tmp_path / table), table)
                for table in tables
            ]
            start_query(*streams, folder).awaitTermination()
            if batch_id == 1:
                for pattern in ("*_checkpoint/commits/*1*", *marker_patterns):
                    markers = list(Path(folder).glob(pattern))
                    assert markers
                    for marker in markers:
                        marker.unlink()

    return run


def test_intake(spark, run_in_deliveries, awkward_dir, folder):
    assert intake.read_appointments(spark, folder).isEmpty()
    run_in_deliveries(["clinic_csv_lines"], intake.start_intake, ["*/_batches/*1"])
    assert_matches_sql(
        intake.read_appointments(spark, folder),
        statement("stream_csv_intake"),
        awkward_dir,
    )
    rejected_sql = f"SELECT file_name, line_no FROM ({statement('checked_lines')}) WHERE NOT line_ok"
    assert_same_rows(
        intake.read_quarantine(spark, folder)
        .dropna(subset="reason")
        .select("file_name", "line_no"),
        create_duckdb_connection(awkward_dir).sql(rejected_sql).fetchall(),
    )


def test_monthly_kpis(spark, run_in_deliveries, awkward_dir, folder, no_broadcast):
    run_in_deliveries(
        ["clinic_raw"], kpis.start_monthly_kpis, ["*/*/*-batch-1/_SUCCESS"]
    )
    result = kpis.KpiTable(spark, folder).read()
    assert_matches_sql(result, statement("stream_monthly_kpis"), awkward_dir)


def test_later_batches_do_not_read_stored_appointments(spark, tmp_path, folder):
    def ingest_batch(batch_id, *patient_ids):
        lines = [
            (f"{batch_id}.csv", 2, None, make_csv_line(patient_id=pid))
            for pid in patient_ids
        ]
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet", schemas.UPLOADED_LINES, lines
        )
        stream_df = feeds.read_file_stream(
            spark, str(tmp_path / "in"), "clinic_csv_lines"
        )
        intake.start_intake(stream_df, folder).awaitTermination()

    ingest_batch(0, "P1", "P1", "P2")
    stored_files = {
        file: file.read_bytes() for file in Path(folder).glob("*/batch=0/*/*.parquet")
    }
    assert stored_files
    # Corrupt the files so that any attempt to read them fails.
    for file in stored_files:
        file.write_bytes(b"unreadable")
    ingest_batch(1, "P2", "P3")
    for file, content in stored_files.items():
        file.write_bytes(content)
    assert sorted(values(intake.read_appointments(spark, folder), "patient_id")) == [
        "P1",
        "P2",
        "P3",
    ]


def test_invoice_balances(spark, run_in_deliveries, awkward_dir, folder):
    def start_query(updates_df, folder):
        initial_df = read_table(spark, awkward_dir, "billing")
        return balances.start_invoice_balances(initial_df, updates_df, folder)

    run_in_deliveries(
        ["billing_updates"], start_query, ["invoices/*/*-batch-1/_SUCCESS"]
    )
    result = balances.get_balance_table(spark, folder).read()
    assert_matches_sql(result, statement("stream_invoice_balances"), awkward_dir)


def test_unbilled_appointments(spark, run_in_deliveries, awkward_dir, folder):
    run_in_deliveries(["appointments", "billing"], unbilled.start_unbilled_appointments)
    result = unbilled.get_unbilled_table(spark, folder).read()
    assert_matches_sql(result, statement("stream_unbilled_appointments"), awkward_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_restart_raises_when_checkpoint_is_missing(spark, empty_dir, folder):
    stream_df = feeds.read_file_stream(
        spark, get_table_path(empty_dir, "clinic_csv_lines"), "clinic_csv_lines"
    )
    intake.start_intake(stream_df, folder).awaitTermination()
    next(Path(folder).glob("*_checkpoint/metadata")).unlink()
    with pytest.raises(StorageError, match="without its checkpoint"):
        intake.start_intake(stream_df, folder)
