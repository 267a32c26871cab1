"""Fixtures shared by all tests."""

import pytest

from tallyward.operators import grouping
from tallyward.operators.cleaning import clean_appointments
from tallyward.queries import inputs
from tallyward.sources.storage import materialize
from tests import support
from tests.awkward import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    return support.create_test_session()


@pytest.fixture(scope="session", autouse=True)
def clean_each_table_once():
    """Cache ``clean_appointments`` by input files, since many queries clean the same raw table."""
    cache = {}

    def clean_with_cache(raw):
        files = tuple(raw.inputFiles())
        if files not in cache:
            cache[files] = materialize(clean_appointments(raw))
        return cache[files]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "clean_appointments", clean_with_cache)
        yield


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return support.write_input_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return support.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def supplied_dir():
    return support.get_test_data_dir("sf0.01")


@pytest.fixture(params=["supplied_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task group limits so that small inputs are partitioned like large ones."""
    monkeypatch.setattr(grouping, "GROUPS_PER_TASK", 500)
    monkeypatch.setattr(grouping, "MAX_GROUPS_PER_TASK", 2000)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, as if both sides of every join were large."""
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
