"""Shared report helpers: unions, grand totals, total rows, exact medians and row numbering."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.sources.storage import materialize, materialized

# Two values share a median bucket only if they agree to about five significant digits.
BUCKETS_PER_LOG_UNIT = 2**16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery.

    Unlike an unpartitioned window, this does not shuffle all rows into a single partition.
    """
    return df.agg(F.sum(column)).scalar()


def with_total_row(
    df: DataFrame, key: str, label: str, **aggregates: Column
) -> DataFrame:
    """Aggregate per non-null ``key`` and add a grand total row flagged by ``is_total``.

    An all-null row is appended so that empty input still produces a total. The aggregates must
    therefore ignore nulls.
    """
    padded_df = union_all(
        [df.dropna(subset=key), df.sparkSession.range(0, 1, 1, 1).select()]
    )
    rollup_df = padded_df.rollup(key).agg(
        *M.alias_columns(is_total=F.grouping(key) == 1, **aggregates)
    )
    return rollup_df.filter(F.col("is_total") | F.col(key).isNotNull()).fillna(
        {key: label}
    )


def compute_exact_medians(
    counts: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` per non-null key from a table of value frequencies.

    ``counts`` has one row per key and distinct value. Values are first counted in narrow
    log-scale buckets, and only the one or two buckets containing the median are sorted, so no
    single task holds all values of a high-cardinality group. A key with only null values gets
    a null median.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = counts.filter(F.col(key).isNotNull()).select(
        key,
        value_col,
        F.when(value.isNull(), 0).otherwise(F.col(weight_col)).alias("size"),
        F.coalesce(bucket, F.lit(0)).alias("bucket"),
    )

    key_window = Window.partitionBy(key)
    offset = F.col("before")
    size = F.col("size")
    total_count = F.col("overall")
    contains_median = (2 * offset <= total_count) & (2 * (offset + size) >= total_count)
    median_buckets = (
        bucketed_df.groupBy(key, "bucket")
        .agg(F.sum(size).alias("size"))
        .withColumn("before", F.sum(size).over(key_window.orderBy("bucket")) - size)
        .withColumn("overall", F.sum(size).over(key_window))
        .filter(contains_median)
        .select(
            key,
            "bucket",
            total_count,
            F.min(offset).over(key_window).alias("below_middle"),
        )
    )
    local_offset = F.sum(size).over(key_window.orderBy(value_col)) - size
    return (
        bucketed_df.join(median_buckets, [key, "bucket"])
        .withColumn("before", F.col("below_middle") + local_offset)
        .filter(contains_median)
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"))
    )


def add_row_numbers(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per non-null key, ordered by a non-null string column.

    Rows are range-partitioned into roughly equal partitions. Each partition is sorted
    independently and offset by the key's row count in the preceding partitions.
    """
    with materialized(df) as materialized_df:
        partitioned_df = materialized_df.repartitionByRange(key, order_col)
        bucketed_df = materialize(
            partitioned_df.withColumn("_bucket", F.spark_partition_id())
        )
    bucket_sizes = bucketed_df.groupBy(key, "_bucket").count()
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_bucket"))
    offsets = bucket_sizes.select(
        key, "_bucket", (running_count - F.col("count")).alias("_offset")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(key, "_bucket").orderBy(order_col)
    )
    return bucketed_df.join(offsets, [key, "_bucket"]).select(
        *df.columns, (F.col("_offset") + local_row_number).cast("int").alias(output_col)
    )
