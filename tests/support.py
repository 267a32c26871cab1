"""Test helpers for building small DataFrames and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward import schemas
from tallyward.session import get_session
from tallyward.sources.storage import materialize
from tallyward.sources.tables import get_table_path

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}

# A synthetic appointment that needs no cleaning. Tests override the fields they exercise.
VALID_ROW = {
    "patient_id": "P1",
    "appointment_date": "2024-01-02",
    "therapist_name": "Dr. A",
    "therapist_id": "T1",
    "department": "Mood Care",
    "appointment_type": "Follow-up",
    "patient_age": 30,
    "patient_gender": "Female",
    "city": "Varnapet",
    "session_duration_mins": 60,
    "attended": True,
    "session_fee": 500.0,
    "payment_status": "Paid",
    "satisfaction_score": 4.0,
    "wait_time_days": 3,
    "referral_source": "Family doctor",
}


def create_test_session() -> SparkSession:
    """Create a local SparkSession tuned for running many short jobs."""
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the external test dataset for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_df(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build a raw DataFrame with one row per mapping, using ``VALID_ROW`` for defaults."""
    return make_df(
        spark,
        schemas.CLINIC_RAW,
        [VALID_ROW | overrides for overrides in row_overrides],
    )


def make_raw_df_from_range(
    spark: SparkSession, num_rows: int, **overrides: str
) -> DataFrame:
    """Materialize ``num_rows`` valid raw rows, overriding fields with SQL expressions on ``id``."""
    exprs = {name: F.lit(value) for name, value in VALID_ROW.items()}
    exprs |= {name: F.expr(sql) for name, sql in overrides.items()}
    typed_cols = [
        exprs[f.name].cast(f.dataType).alias(f.name) for f in schemas.CLINIC_RAW
    ]
    return materialize(spark.range(0, num_rows, 1, 4).select(typed_cols))


def make_csv_line(**overrides: str) -> str:
    """Format ``VALID_ROW`` as a CSV line, with the given fields overridden."""
    return ",".join(map(str, (VALID_ROW | overrides).values()))


def write_parquet(path, schema: StructType, rows: Iterable) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_input_tables(data_dir, rows_by_table: Mapping[str, Iterable]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(
            get_table_path(str(data_dir), name), schema, rows_by_table.get(name, [])
        )
    return str(data_dir)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = get_table_path(data_dir, name)
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (float, int))]
    numeric = [f"{value + 0.0:.9g}" for value in row if isinstance(value, (float, int))]
    return non_numeric, numeric, [value is None for value in row]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and floating-point error."""
    actual_counts, expected_counts = (
        Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"Surplus {extra[:5]}, lacking {missing[:5]}"
    for a, b in zip(extra, missing):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} instead of {b}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as ``sql`` run in DuckDB."""
    expected = create_duckdb_connection(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def get_explain_output(df: DataFrame, mode: str) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_explain_output(df, "formatted")


def get_shuffled_input_files(df: DataFrame) -> set[str]:
    """Return the input files scanned upstream of a shuffle in the physical plan."""

    def collect_files(node, is_shuffled: bool) -> set[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_files(node.executedPlan(), is_shuffled)
        if node_type == "FileSourceScanExec" and is_shuffled:
            return set(node.relation().inputFiles())
        children = [node.children().apply(i) for i in range(node.children().size())]
        is_child_shuffled = is_shuffled or node_type == "ShuffleExchangeExec"
        return set().union(
            *(collect_files(child, is_child_shuffled) for child in children)
        )

    return collect_files(df._jdf.queryExecution().executedPlan(), False)
