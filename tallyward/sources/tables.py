"""Read Parquet tables with schema validation and write them in overwrite mode."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from tallyward import schemas
from tallyward.errors import MissingInputError, SchemaError
from tallyward.session import run_concurrently
from tallyward.sources import storage

# Type families that may be cast between, as they differ only in physical representation.
_COMPATIBLE_TYPES = (NumericType, (TimestampType, TimestampNTZType))


def require_columns(
    columns: Iterable[str], required: Iterable[str], label: str
) -> None:
    """Raise :class:`SchemaError` listing all missing required columns, if there are any."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{label} lacks the columns {', '.join(missing)}")


def conform_to_schema(frame: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the schema's columns in order, casting compatible types and rejecting others."""
    require_columns(frame.columns, schema.names, label)
    columns = []
    for field in schema:
        actual, expected = frame.schema[field.name].dataType, field.dataType
        if actual == expected:
            columns.append(field.name)
        elif any(
            isinstance(actual, t) and isinstance(expected, t) for t in _COMPATIBLE_TYPES
        ):
            columns.append(F.col(field.name).cast(expected))
        else:
            raise SchemaError(
                f"{label} has {field.name} as {actual.simpleString()}, not {expected.simpleString()}"
            )
    return frame.select(*columns)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files and conform them to the schema of the input table ``name``."""
    storage.require_input(spark, path, f"table {name}")
    return conform_to_schema(
        spark.read.parquet(path), schemas.TABLES[name], f"Table {name}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a success marker."""
    return storage.exists(spark, f"{path}/{storage.SUCCESS_MARKER}")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise :class:`MissingInputError` if the table is missing or partially written."""
    if not is_complete(spark, path):
        raise MissingInputError(
            f"No complete table at {path}; run the job that writes it first"
        )


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a job's output table, checking that the write completed."""
    require_complete(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Check that ``path`` can be overwritten and return a writer with success markers enabled."""
    storage.require_replaceable(frame.sparkSession, path)
    writer = frame.write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path``, or only the partitions in ``frame``, and read it back."""
    mode = "dynamic" if keep_other_partitions else "static"
    writer = create_overwrite_writer(frame, path).option("partitionOverwriteMode", mode)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return read_output_table(frame.sparkSession, path, frame.schema)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
