"""Test each built-in query against its reference SQL on supplied, edge-case and empty tables."""

from functools import partial

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyward.operators.cleaning import clean_appointments
from tallyward.queries import inputs
from tallyward.queries.listing import get_all_queries
from tallyward.queries.statements import has_statement, statement
from tallyward.session import run_concurrently
from tests.support import assert_matches_sql, get_explain_output

QUERIES = get_all_queries()
JOB_GROUP_PROPERTY = "spark.jobGroup.id"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plan of every DataFrame written under the ``watched`` job group."""
    plans, original_write = [], DataFrame.write.fget

    def capturing_write(df):
        if (
            df.sparkSession.sparkContext.getLocalProperty(JOB_GROUP_PROPERTY)
            == "watched"
        ):
            plans.append(get_explain_output(df, "simple"))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capturing_write))
    return plans


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(
    spark, name, supplied_dir, awkward_dir, empty_dir, written_plans
):
    def check_query(data_dir):
        spark.sparkContext.setLocalProperty(
            JOB_GROUP_PROPERTY, "watched" if data_dir == awkward_dir else ""
        )
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, statement(name), data_dir)
        return get_explain_output(result, "simple")

    data_dirs = (awkward_dir, supplied_dir, empty_dir)
    plans = (
        run_concurrently(spark, [partial(check_query, path) for path in data_dirs])
        + written_plans
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_flat_queries_run_directly_on_raw_table(spark, awkward_dir, monkeypatch):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), statement(name), awkward_dir
        )

    monkeypatch.setattr(inputs, "clean_appointments", clean_appointments)
    names = [
        "department_performance",
        "top_therapists",
        "filtered_appointments",
        "financial_pivot",
    ]
    run_concurrently(spark, [partial(check_query, name) for name in names])


def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir):
    def collect_rows(name):
        return QUERIES[name](spark, empty_dir).collect()

    names = [name for name in QUERIES if not has_statement(name)]
    assert not any(
        run_concurrently(spark, [partial(collect_rows, name) for name in names])
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
