"""Tests for defect injection: defect rates, determinism and detection by the cleaning audit."""

import math

import pytest
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.operators import defects
from tallyward.operators.cleaning import cleaning_audit
from tallyward.queries.inputs import clinic_data
from tests.support import assert_same_rows


def is_within_sampling_error(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 1


def test_audit_detects_each_defect_at_expected_rate(spark, supplied_dir):
    clean_df = clinic_data(spark, supplied_dir).filter(
        "therapist_name IS NOT NULL AND session_fee > 0"
    )
    raw_df = defects.to_raw_table(defects.inject_defects(clean_df))
    audit_counts = dict(cleaning_audit(raw_df).collect())
    expected_rates = {
        "unreadable_dates": 0,
        "slash_dates": 0.05,
        "negative_fees": 0.03,
        "invalid_ages": 0.04,
        "missing_names": 0.03,
        "invalid_scores": 0.02,
    }
    for metric, rate in expected_rates.items():
        assert is_within_sampling_error(
            audit_counts[metric], rate * audit_counts["rows_before"]
        ), metric

    overlap_count = raw_df.filter(
        "appointment_date LIKE '%/%' AND session_fee < 0"
    ).count()
    assert is_within_sampling_error(
        overlap_count, 0.05 * 0.03 * audit_counts["rows_before"]
    )


def test_defects_depend_on_seed_but_not_row_order(spark, awkward_dir):
    clean_df = clinic_data(spark, awkward_dir)
    dirty_df = defects.inject_defects(clean_df)
    assert_same_rows(
        dirty_df.select(*schemas.RAW_COLUMNS), clean_df.select(*schemas.RAW_COLUMNS)
    )
    assert_same_rows(defects.inject_defects(clean_df.repartition(5, "city")), dirty_df)
    assert not defects.inject_defects(clean_df, seed=1).exceptAll(dirty_df).isEmpty()


def test_all_unattended_sessions_are_scored_when_rate_exceeds_their_share(
    spark, awkward_dir
):
    rates = defects.DefectRates(unattended_scores=0.9)
    for row in defects.inject_defects(clinic_data(spark, awkward_dir), rates).collect():
        allowed_scores = (
            (1, 2, 3, 4, 5) if row.attended is False else (row.satisfaction_score,)
        )
        assert row.dirty_score in allowed_scores
        assert row.dirty_age in (row.patient_age, *defects.INVALID_AGES)


def test_duplicates_make_up_expected_fraction_of_output(spark, data_dir):
    clean_df = clinic_data(spark, data_dir)
    result_df = defects.append_duplicates(clean_df)
    duplicates_df = result_df.filter("is_copy").drop("is_copy")
    assert is_within_sampling_error(duplicates_df.count(), clean_df.count() / 19)
    assert duplicates_df.exceptAll(clean_df).isEmpty()
    assert_same_rows(result_df.filter(~F.col("is_copy")).drop("is_copy"), clean_df)
    with pytest.raises(ValueError):
        defects.append_duplicates(clean_df, share=0.6)
