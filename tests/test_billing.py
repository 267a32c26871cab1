"""Tests for invoice storage: reruns, out-of-order batches and interrupted commits."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallyward import schemas
from tallyward.errors import StorageError
from tallyward.operators.billing import RATE_CARD, get_effective_updates
from tallyward.plans.billing import RATE_QUARANTINE_TABLE, InvoiceTable, run_billing
from tallyward.queries.statements import statement
from tallyward.sources.tables import read_output_table, read_table
from tallyward.sources.upserts import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_shuffled_input_files,
    values,
)

ENTRY_SCHEMA = schemas.schema(key=schemas.STRING, value=schemas.INT)
CHANGE_SCHEMA = schemas.schema(ENTRY_SCHEMA, is_deleted=schemas.BOOLEAN)


def test_second_billing_run_only_invoices_unbilled_appointments(spark, folder):
    ids_and_types = [
        ("A1", "Therapy"),
        ("A1", "Therapy"),
        ("A2", "Therapy"),
        ("A3", "Home Visit"),
    ]
    rows = [
        (appt_id, "P1", "C1", None, 60, "Completed", appt_type)
        for appt_id, appt_type in ids_and_types
    ]
    appointments_df = make_df(spark, schemas.APPOINTMENTS, rows)
    adjustment_rows = [("A1", None, Decimal(20)), ("A2", Decimal("0.01"), Decimal(20))]
    adjustments_df = make_df(spark, schemas.FEE_ADJUSTMENTS, adjustment_rows)

    def run_and_collect(run_name, rates):
        invoices_df = run_billing(
            appointments_df, adjustments_df, folder, run_name, rates
        )
        unpriced_df = read_output_table(spark, f"{folder}/{RATE_QUARANTINE_TABLE}")
        return sorted(values(invoices_df, "final_amount")), values(
            unpriced_df, "appointment_id"
        )

    assert run_and_collect("monday", RATE_CARD) == ([Decimal("130.01"), 150], ["A3"])
    assert run_and_collect("tuesday", {"Therapy": 999, "Home Visit": 80}) == (
        [80, Decimal("130.01"), 150],
        [],
    )


def test_merge_handles_out_of_order_overlapping_and_replayed_batches(
    spark, awkward, awkward_dir, folder
):
    updates = sorted(awkward["billing_updates"], key=lambda row: row[1], reverse=True)
    batches = {
        "newest": updates[:100],
        "oldest": updates[180:],
        "overlap": updates[60:200],
    }
    invoice_table = InvoiceTable(spark, folder)
    for batch_name in [*batches, "oldest"]:
        invoice_table.open(read_table(spark, awkward_dir, "billing"))
        invoice_table.merge(
            batch_name, make_df(spark, schemas.BILLING_UPDATES, batches[batch_name])
        )
    assert_matches_sql(
        invoice_table.read(), statement("merge_billing_updates"), awkward_dir
    )


def test_upserts_across_compaction(spark, folder):
    table = UpsertTable(spark, folder, ENTRY_SCHEMA, ["key"], compact_after=2)
    assert table.read().collect() == []
    steps = [
        ([("a", 1, False), (None, 1, False), ("b", 1, True)], {"a": 1, None: 1}),
        ([("a", 2, False), ("b", 2, False)], {"a": 2, "b": 2, None: 1}),
        ([("a", None, True), (None, 3, False)], {"b": 2, None: 3}),
        ([("a", 4, False), ("b", None, True)], {"a": 4, None: 3}),
        ([(None, None, True)], {"a": 4}),
    ]
    for i, (changes, expected) in enumerate(steps):
        table.commit(f"step{i}", make_df(spark, CHANGE_SCHEMA, changes))
        assert_same_rows(table.read(), expected.items())
    assert len(list(Path(folder).iterdir())) == 2

    table.commit("step1", make_df(spark, CHANGE_SCHEMA, steps[1][0]))
    assert_same_rows(table.read(), [("a", 4)])


def test_incomplete_commit_is_ignored_and_can_be_retried(spark, folder):
    table = UpsertTable(spark, folder, ENTRY_SCHEMA, ["key"])
    table.commit("first", make_df(spark, ENTRY_SCHEMA, [("a", 1)]))
    table.commit("second", make_df(spark, ENTRY_SCHEMA, [("a", 2)]))
    next(Path(folder).glob("*/*-second/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])

    table.commit("second", make_df(spark, ENTRY_SCHEMA, [("a", 2), ("b", 2)]))
    assert_same_rows(table.read(), [("a", 2), ("b", 2)])
    with pytest.raises(StorageError):
        table.commit("../elsewhere", table.read())


def test_read_and_merge_do_not_shuffle_snapshot(
    spark, awkward_dir, folder, no_broadcast
):
    updates_df = read_table(spark, awkward_dir, "billing_updates")
    invoice_table = InvoiceTable(spark, folder)
    invoice_table.open(read_table(spark, awkward_dir, "billing"))
    for parity in (0, 1):
        invoice_table.merge(
            f"part{parity}", updates_df.filter(f"pmod(update_id, 2) = {parity}")
        )
    assert_matches_sql(
        invoice_table.read(), statement("merge_billing_updates"), awkward_dir
    )

    for df in (
        invoice_table.read(),
        get_effective_updates(invoice_table.versions.parts(), updates_df),
    ):
        shuffled_files = " ".join(get_shuffled_input_files(df))
        assert "0001-part0" in shuffled_files and "0000-opening" not in shuffled_files
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_writer_expires_only_its_own_superseded_generations(spark, folder):
    def list_generations_with_data():
        return sorted(
            {int(file.parent.parent.name) for file in Path(folder).rglob("part-*")}
        )

    def open_table():
        return UpsertTable(
            spark, folder, ENTRY_SCHEMA, ["key"], compact_after=0, bucketed=True
        )

    open_table().commit("earlier", make_df(spark, ENTRY_SCHEMA, [("a", 0)]))
    writer = open_table()
    for i in (1, 2, 3):
        writer.commit(f"step{i}", make_df(spark, ENTRY_SCHEMA, [("b", i)]))
    assert list_generations_with_data() == [0, 2, 3]
    writer.expire(keep=0)
    assert list_generations_with_data() == [0, 3] and writer.has("step1")
    assert_same_rows(open_table().read(), [("a", 0), ("b", 3)])
