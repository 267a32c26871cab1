"""Tests that incremental cleaning produces the same table as a full rebuild."""

from pathlib import Path

import pytest

from tallyward.errors import StorageError
from tallyward.operators.cleaning import clean_appointments
from tallyward.operators.grouping import get_task_count
from tallyward.plans.cleaning import CLEANED_TABLE, load_cleaned, run_cleaning
from tallyward.plans.incremental import IncrementalCleaner
from tests.support import (
    assert_same_rows,
    make_raw_df_from_range,
    make_raw_df,
    settings,
)

HISTORICAL_ROWS = [
    {"appointment_date": "2023-01-05", "session_fee": -1},
    {"appointment_date": "2023-02-05", "session_fee": 100, "therapist_name": None},
    {"appointment_date": "2023-03-05", "session_fee": 300},
]


def test_only_affected_months_are_rewritten(spark, folder):
    batches = [
        ("history", HISTORICAL_ROWS, [202301, 202302, 202303]),
        ("neutral", [{"session_fee": 200}], [202401]),
        ("resent", HISTORICAL_ROWS[2:], [202301, 202303]),
        (
            "renamed",
            [{"session_fee": None, "therapist_name": "Dr. Z"}],
            [202302, 202401],
        ),
    ]
    cleaner = IncrementalCleaner(spark, folder)
    for batch_name, rows, expected_months in batches:
        assert cleaner.apply(batch_name, make_raw_df(spark, *rows)) == expected_months
    assert cleaner.apply("resent", make_raw_df(spark, *HISTORICAL_ROWS[2:])) == []

    assert cleaner.applied() == ["history", "neutral", "renamed", "resent"]
    all_rows = [row for _, rows, _ in batches for row in rows]
    assert_same_rows(cleaner.read(), clean_appointments(make_raw_df(spark, *all_rows)))


def test_interrupted_batch_is_recovered_by_next_batch(spark, folder, monkeypatch):
    cleaner = IncrementalCleaner(spark, folder)
    cleaner.apply("history", make_raw_df(spark, *HISTORICAL_ROWS))
    original_rewrite = cleaner._rewrite

    def rewrite_then_fail(*args):
        original_rewrite(*args)
        raise InterruptedError

    monkeypatch.setattr(cleaner, "_rewrite", rewrite_then_fail)
    high_fee_row = {"session_fee": 900}
    low_fee_row = {"session_fee": 10}
    with pytest.raises(InterruptedError):
        cleaner.apply("dear", make_raw_df(spark, high_fee_row))

    # The next batch moves the median back to its last committed value.
    restarted_cleaner = IncrementalCleaner(spark, folder)
    restarted_cleaner.apply("cheap", make_raw_df(spark, low_fee_row))
    assert_same_rows(
        restarted_cleaner.read(),
        clean_appointments(
            make_raw_df(spark, *HISTORICAL_ROWS, high_fee_row, low_fee_row)
        ),
    )


def test_median_change_does_not_rewrite_files_of_valid_rows(spark, folder):
    def get_valid_file_mtimes():
        files = Path(folder, CLEANED_TABLE).glob("*/*/part=from-history/*.parquet")
        return {file: file.stat().st_mtime_ns for file in files}

    cleaner = IncrementalCleaner(spark, folder)
    all_rows = []
    # The imputed fee is 200, then 300 (the same as a valid row's fee), then 400.
    for batch_name, fees in {
        "history": [-1, 100, 300],
        "equal": [500],
        "apart": [500],
    }.items():
        mtimes_before = get_valid_file_mtimes()
        batch_rows = [{"session_fee": fee} for fee in fees]
        all_rows += batch_rows
        cleaner.apply(batch_name, make_raw_df(spark, *batch_rows))
        assert_same_rows(
            cleaner.read(), clean_appointments(make_raw_df(spark, *all_rows))
        )
        assert get_valid_file_mtimes() and mtimes_before in (
            {},
            get_valid_file_mtimes(),
        )


def test_large_batches_are_merged_into_few_files_per_month(spark, folder, small_tasks):
    def make_batch(num_rows):
        return make_raw_df_from_range(
            spark,
            num_rows,
            patient_id="id div 24",
            appointment_date="concat('2023-', id % 12 + 1, '-05')",
            session_fee="if(id % 7 = 0, -1, 500)",
        )

    cleaner = IncrementalCleaner(spark, folder)
    history_df = make_batch(3000)
    overlapping_df = make_batch(4000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cleaner.apply("history", history_df)
    cleaner.apply("overlapping", overlapping_df)

    files = list(Path(folder).glob("deliveries/rows/delivery=history/*/*/*.parquet"))
    assert 2 * 12 <= len(files) <= 2 * 12 + get_task_count(spark, 3000)
    assert_same_rows(
        cleaner.read(), clean_appointments(history_df.union(overlapping_df))
    )


def test_full_and_incremental_loads_do_not_overwrite_each_other(spark, tmp_path):
    history_df = make_raw_df(spark, *HISTORICAL_ROWS)
    late_df = make_raw_df(spark, {})
    full_dir = str(tmp_path / "cleaned")
    incremental_dir = str(tmp_path / "delivered")

    run_cleaning(history_df, full_dir, with_csv=False)
    with pytest.raises(StorageError, match="not built from deliveries"):
        IncrementalCleaner(spark, full_dir).apply("late", late_df)

    IncrementalCleaner(spark, incremental_dir).apply("history", history_df)
    with pytest.raises(StorageError, match="kept by deliveries"):
        run_cleaning(late_df, incremental_dir)

    assert load_cleaned(spark, full_dir).count() == len(HISTORICAL_ROWS)
    assert_same_rows(
        load_cleaned(spark, incremental_dir), load_cleaned(spark, full_dir)
    )
