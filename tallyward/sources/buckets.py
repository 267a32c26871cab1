"""Bucketed Parquet tables, which avoid a shuffle when joined on the bucket keys.

Spark only reads bucketing metadata from its catalog. Each call registers an external table and
drops it before returning, so only the data directory persists.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.sources.storage import qualify_path, scratch_path
from tallyward.sources.tables import create_overwrite_writer


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyward_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Overwrite the table at ``path`` with one sorted file per bucket."""
    path = qualify_path(df.sparkSession, path)
    writer = create_overwrite_writer(df.repartition(num_buckets, *keys), path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`. The keys and bucket count must match."""
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({quoted_keys}) "
            f"SORTED BY ({quoted_keys}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame as a bucketed scratch table for repeated joins on the same keys."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_path(spark) as path:
        write_bucketed(df, path, keys, num_buckets)
    return read_bucketed(spark, path, df.schema.toNullable(), keys, num_buckets)
