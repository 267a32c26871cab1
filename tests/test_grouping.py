"""Tests that deduplicating large tables bounds partition size and matches ``distinct()``."""

import pytest
from pyspark.sql import functions as F

from tallyward.operators import cleaning, grouping
from tests.support import (
    assert_same_rows,
    get_explain_output,
    make_raw_df_from_range,
    values,
)


def get_max_partition_size(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.mark.parametrize(
    "step", [cleaning.drop_exact_duplicates, cleaning.clean_appointments]
)
def test_partition_size_stays_bounded_as_table_grows(spark, small_tasks, step):
    for distinct_count in (4000, 16000):
        result_df = step(
            make_raw_df_from_range(
                spark, distinct_count + 100, patient_id=f"id % {distinct_count}"
            )
        )
        assert result_df.count() == distinct_count
        assert get_max_partition_size(result_df) < 2 * grouping.GROUPS_PER_TASK


def test_no_partial_aggregation_before_shuffle(spark, small_tasks):
    result_df = cleaning.drop_exact_duplicates(
        make_raw_df_from_range(spark, 4000, patient_id="id")
    )
    _, pre_shuffle_plan = get_explain_output(result_df, "simple").split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("cluster_by", [[], ["city"]])
def test_deduplicates_skewed_rows_nulls_and_signed_zeros(
    spark, small_tasks, cluster_by
):
    raw_df = make_raw_df_from_range(
        spark,
        30_000,
        patient_id="if(id < 6000, id div 10, null)",
        city="if(id < 3000, 'Varnapet', null)",
        session_fee="if(id < 6000, elt(int(id % 4) + 1, '0.0', '-0.0', 'NaN', null), '1')",
    ).withColumnRenamed("department", "dept.name")
    result_df = cleaning.drop_exact_duplicates(raw_df, cluster_by=cluster_by)
    assert "Union" in get_explain_output(result_df, "simple")
    assert_same_rows(result_df, raw_df.distinct())


@pytest.mark.parametrize("groups", [10**6, 10**8, 10**10])
def test_task_count_scales_with_group_count(spark, groups):
    assert (
        groups / grouping.get_task_count(spark, groups) <= grouping.MAX_GROUPS_PER_TASK
    )
