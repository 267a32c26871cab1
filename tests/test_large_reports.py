"""Test that report task counts scale with the raw table's size without changing results."""

import pytest

from tallyward.operators import cleaning, grouping
from tallyward.queries import inputs
from tallyward.queries.listing import get_all_queries
from tests.support import VALID_ROW, assert_same_rows, write_input_tables

NUM_EXTRA_ROWS = 6000
JOB_GROUP_PROPERTY = "spark.jobGroup.id"
REPORT_NAMES = [
    "age_mix_over_time",
    "appointment_mix",
    "appointments_by_type",
    "approx_fee_wait_percentiles",
    "attendance_breakdown",
    "cleaning_audit",
    "demographic_mix",
    "financial_kpis",
    "insight_facts",
    "monthly_appointments",
    "monthly_trend_pivot",
    "revenue_leakage",
    "revenue_waterfall",
    "weekly_revenue",
    "dashboard_band",
    "executive_summary",
    "inject_defects",
]


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory, awkward):
    # Synthetic patients, some of them duplicated.
    extra_rows = [
        VALID_ROW | {"patient_id": f"N{i % 4000}"} for i in range(NUM_EXTRA_ROWS)
    ]
    tables = {"clinic_raw": [*awkward["clinic_raw"], *extra_rows]}
    return write_input_tables(tmp_path_factory.mktemp("large"), tables)


def get_rows_and_max_stage_tasks(spark, query_name, data_dir):
    """Run a query and return its rows and the maximum task count across its stages."""
    sc = spark.sparkContext
    sc.setLocalProperty(JOB_GROUP_PROPERTY, query_name)
    try:
        rows = get_all_queries()[query_name](spark, data_dir).collect()
    finally:
        sc.setLocalProperty(JOB_GROUP_PROPERTY, None)
    # The status tracker is updated asynchronously, so drain the listener bus first.
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query_name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return rows, max(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_task_count_scales_with_table_size(
    spark, large_dir, monkeypatch, request, name
):
    expected = get_all_queries()[name](spark, large_dir).collect()

    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(inputs, "clean_appointments", cleaning.clean_appointments)
    actual, num_tasks = get_rows_and_max_stage_tasks(spark, name, large_dir)

    assert NUM_EXTRA_ROWS / num_tasks <= grouping.GROUPS_PER_TASK
    assert actual
    assert_same_rows(actual, expected)
