"""DataFrame helpers for reading corpus tables, estimating bucket counts and sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyward.sources.storage import require_input
from tallyward.sources.tables import require_columns, get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Per-row cost on top of the text size, so that rows with empty text are also spread across tasks.
_ROW_OVERHEAD_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS` from ``data_dir``. Extra columns are allowed."""
    path = get_table_path(data_dir, name)
    require_input(spark, path, f"table {name}")
    df = spark.read.parquet(path)
    require_columns(
        df.columns, DataType.fromDDL(TABLE_SCHEMAS[name]).names, f"Table {name}"
    )
    return df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def estimate_bucket_count(docs_df: DataFrame, bucket_bytes: int) -> int:
    """Estimate how many buckets keep the ``text`` data within about ``bucket_bytes`` per bucket."""
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    total_bytes = docs_df.agg(F.sum(row_bytes)).first()[0] or 0
    shuffle_partitions = int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(total_bytes / bucket_bytes))


def bounded_sample(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, so the result is independent of partitioning.

    ``row_count`` is the approximate number of rows in ``df``. It is used to filter out most rows
    before the shuffle.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 62))
    fraction = 4 * limit / max(row_count, 1)
    return (
        df.filter(row_hash < fraction * (1 << 62))
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )
