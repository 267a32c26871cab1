"""High-cardinality aggregations (about as many groups as rows) with bounded memory per task.

By default, Spark holds all groups of an input split in memory before the shuffle, and a fixed
fraction of all groups after it. This module repartitions first, scaling the number of partitions
with the data size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import column_named
from tallyward.operators.joins import SAMPLE_FRACTION, HotKeys

GROUPS_PER_TASK = 250_000
MAX_GROUPS_PER_TASK = 1_000_000

# Spark buffers shuffle writes above this partition count, so prefer larger tasks to exceeding it.
_UNBUFFERED_PARTITIONS = 200


def get_task_count(spark: SparkSession, groups: int) -> int:
    """Return a task count that uses every core and respects :data:`MAX_GROUPS_PER_TASK`."""
    preferred_tasks = min(math.ceil(groups / GROUPS_PER_TASK), _UNBUFFERED_PARTITIONS)
    min_tasks = math.ceil(groups / MAX_GROUPS_PER_TASK)
    return max(preferred_tasks, min_tasks, spark.sparkContext.defaultParallelism)


def sample_rows(rows: DataFrame) -> DataFrame:
    """Return a small sample of the rows for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def aggregate_in_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    groups: int,
    cluster_by: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate_fn(rows)``, which must never combine rows with different ``keys``.

    ``groups`` is an upper bound on the number of groups and only affects partitioning.
    ``cluster_by`` is a subset of the keys. Each task receives few of its values, so writing a
    table partitioned by those columns produces few files.

    Rows with a hot key are partially aggregated before the shuffle. If the rows are expensive to
    compute, pass a ``sample`` of their key columns, derived by calling :func:`sample_rows` on
    their source. All rows are aggregated regardless of what the sample contains.
    """
    if groups <= MAX_GROUPS_PER_TASK:
        return (
            aggregate_fn(rows).repartition(*cluster_by)
            if cluster_by
            else aggregate_fn(rows)
        )
    num_partitions = get_task_count(rows.sparkSession, groups)
    partition_columns = [
        column_named(name) for name in dict.fromkeys([*cluster_by, *keys])
    ]

    def repartition_by_keys(df: DataFrame) -> DataFrame:
        return (df.repartitionByRange if cluster_by else df.repartition)(
            num_partitions, *partition_columns
        )

    sample = sample_rows(rows).select(partition_columns) if sample is None else sample
    key_hash = F.xxhash64(*map(column_named, sample.columns))
    hot_hashes = list(
        HotKeys(sample.select(key_hash.alias("key")), "key", fraction=1.0).pieces
    )
    if not hot_hashes:
        return aggregate_fn(repartition_by_keys(rows))
    is_hot = key_hash.isin(hot_hashes)
    return aggregate_fn(repartition_by_keys(rows.filter(~is_hot))).unionByName(
        aggregate_fn(rows.filter(is_hot))
    )
