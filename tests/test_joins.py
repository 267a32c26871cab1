"""Test that skew-safe joins match plain join results and keep partitions balanced."""

import re

import pytest
from pyspark.sql import functions as F

from tallyward.operators import master
from tallyward.operators.joins import (
    HotKeys,
    fits_broadcast,
    join_children,
    skew_safe_join,
)
from tallyward.operators.totals import add_row_numbers
from tallyward.queries.inputs import MASTER_SOURCES
from tallyward.sources.storage import materialize
from tallyward.sources.tables import read_tables
from tests.support import (
    get_executed_plan,
    get_explain_output,
    settings,
    get_shuffled_input_files,
)

NUM_ROWS = 60_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 997) END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    """Dimension table in which the hot key is duplicated and some fact keys are missing."""
    key_expr = (
        "CASE WHEN id < 2 THEN 'hot' WHEN id > 2 THEN string(id + 100) END AS key"
    )
    return spark.range(1200).selectExpr(key_expr, "id AS attribute")


@pytest.fixture
def unaided(spark, no_broadcast):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def get_checksum_and_max_partition_share(df):
    checksum = F.sum(F.hash(*sorted(df.columns))).alias("content")
    stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), checksum)
        .collect()
    )
    num_rows = sum(row.n for row in stats)
    return (num_rows, sum(row.content for row in stats)), max(
        row.n for row in stats
    ) / num_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_balances_skewed_facts(facts, dimension, how, unaided):
    expected, baseline_share = get_checksum_and_max_partition_share(
        facts.join(dimension, "key", how)
    )
    checksum, max_share = get_checksum_and_max_partition_share(
        skew_safe_join(facts, dimension, "key", how)
    )
    assert checksum == expected
    assert max_share < 0.6 * baseline_share


def test_join_children_balances_skewed_children(facts, dimension, unaided):
    expected, baseline_share = get_checksum_and_max_partition_share(
        dimension.join(facts, "key", "left")
    )
    checksum, max_share = get_checksum_and_max_partition_share(
        join_children(dimension, facts, "key")
    )
    assert checksum == expected
    assert max_share < 0.6 * baseline_share


def test_join_children_balances_duplicate_rows(facts, dimension, unaided):
    duplicates_df = facts.select("key")
    expected, baseline_share = get_checksum_and_max_partition_share(
        duplicates_df.join(dimension, "key", "left")
    )
    checksum, max_share = get_checksum_and_max_partition_share(
        join_children(duplicates_df, dimension, "key")
    )
    assert checksum == expected
    assert max_share < 0.6 * baseline_share


def test_join_children_handles_different_hot_keys_on_each_side(spark, facts, unaided):
    key_expr = "if(id % 2 = 0, '5', string(id)) AS key"
    children_df = spark.range(NUM_ROWS // 4).selectExpr(key_expr, "id AS child")
    expected, _ = get_checksum_and_max_partition_share(
        facts.join(children_df, "key", "left")
    )
    assert (
        get_checksum_and_max_partition_share(join_children(facts, children_df, "key"))[
            0
        ]
        == expected
    )


def test_empty_salt_buckets_do_not_duplicate_parent_rows(facts, dimension, unaided):
    duplicates_df = facts.select("key", F.lit(1).alias("id")).coalesce(1)
    expected, _ = get_checksum_and_max_partition_share(
        dimension.join(duplicates_df, "key", "left")
    )
    assert (
        get_checksum_and_max_partition_share(
            join_children(dimension, duplicates_df, "key")
        )[0]
        == expected
    )


def test_join_again_does_not_reshuffle_rows(facts, dimension, unaided):
    expected, baseline_share = get_checksum_and_max_partition_share(
        facts.join(dimension, "key")
    )
    joined_df = HotKeys(facts, "key").join_again(dimension)
    checksum, max_share = get_checksum_and_max_partition_share(joined_df)
    assert checksum == expected and max_share < 0.6 * baseline_share
    assert joined_df.inputFiles() and not get_shuffled_input_files(joined_df)


def test_only_hot_keys_are_salted(facts):
    assert set(HotKeys(facts, "key").pieces) == {"hot", None}
    assert HotKeys(facts, "id").pieces == {}


def test_broadcast_depends_on_table_size(spark, facts, dimension):
    assert not fits_broadcast(spark.range(10**10))
    joined_df = skew_safe_join(facts, dimension, "key").agg(F.sum("attribute"))
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)


def test_all_keys_above_skew_threshold_are_salted(spark):
    df = spark.range(1_000_000).selectExpr("id % 100 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert set(HotKeys(df, "key").pieces) == set(range(100))


def test_add_row_numbers_orders_common_prefix_labels_across_ranges(spark, unaided):
    labels_df = spark.range(1, 3000).selectExpr(
        "id", "'k' AS key", "printf('same %04d', id) AS text"
    )
    numbered_rows = add_row_numbers(labels_df, "key", "text", "place").collect()
    assert len(numbered_rows) == 2999 and all(
        row.place == row.id for row in numbered_rows
    )


def test_salted_joins_preserve_column_pruning(spark, supplied_dir, no_broadcast):
    appointments, *other_tables, feedback = read_tables(
        spark, supplied_dir, *MASTER_SOURCES, "feedback"
    )
    is_hot = F.hash("appointment_id") % 2 == 0
    skewed_keys = {
        key: F.when(is_hot, "hot").otherwise(F.col(key))
        for key in appointments.columns[1:3]
    }
    master_df = master.build_master(
        materialize(appointments.withColumns(skewed_keys)), *other_tables
    )
    # Counting distinct patients does not need the clinicians join at all.
    revenue_cols = "clinician_id final_amount"
    cases = [
        (
            master.star_summary(master_df, feedback),
            f"{revenue_cols} appointment_status satisfaction_score",
        ),
        (master.star_monthly_revenue(master_df), f"{revenue_cols} appointment_date"),
        (master.clinician_performance(master_df), f"{revenue_cols} clinician_name"),
        (master.patients_by_gender(master_df), "gender"),
        (master.star_insight_facts(master_df), f"{revenue_cols} clinician_name"),
    ]
    for report_df, required_cols in cases:
        plan = get_explain_output(report_df, "formatted")
        scanned_cols = set(
            re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
        )
        assert "_piece" in plan
        assert scanned_cols == {"appointment_id", "patient_id", *required_cols.split()}
