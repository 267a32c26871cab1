"""Skew-resistant joins that salt hot keys.

No broadcast hints are used. A side within the session's broadcast threshold is left to the
planner. Above it, rows with a hot key are salted by their source partition ID. This distributes
even identical rows and references no extra column, so column pruning still applies. A retried
task reads the same partition and therefore assigns the same salts.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.sources.buckets import materialize_bucketed
from tallyward.sources.storage import materialize

# Sampling only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 25
SALTS_PER_PARTITION = 4

_SALT_COLUMN = "_piece"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """Detects and salts the most frequent values of ``key`` in ``rows``, sampling lazily, once."""

    rows: DataFrame
    key: str
    fraction: float = SAMPLE_FRACTION

    @cached_property
    def pieces(self) -> dict[object, int]:
        """Salt count per hot key, rounded up to a power of two to keep the CASE expression short.

        A hot key holds more than one salt's share of the rows, which bounds the number of hot keys.
        """
        sample_df = self.rows.select(self.key).sample(self.fraction, seed=0)
        counts_df = sample_df.rollup(self.key).agg(
            F.count(F.lit(1)).alias("n"), F.grouping_id()
        )
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_salts = num_partitions * SALTS_PER_PARTITION
        top_counts = counts_df.orderBy(F.desc("n")).limit(total_salts + 1).collect()
        return {
            value: 2 ** math.ceil(math.log2(count / top_counts[0].n * total_salts))
            for value, count, is_total in top_counts
            if not is_total
            and count >= MIN_SAMPLED_ROWS
            and count * total_salts > top_counts[0].n
        }

    def piece_count(self) -> Column:
        """Return the number of salts for each row's key, or null if the key is not hot."""
        key = F.col(self.key)
        salt_count_expr = F.when(key.isNull(), F.lit(self.pieces.get(None)).cast("int"))
        for num_salts in sorted(set(self.pieces.values())):
            hot_values = [value for value, n in self.pieces.items() if n == num_salts]
            salt_count_expr = salt_count_expr.when(key.isin(hot_values), num_salts)
        return salt_count_expr

    def split(self, df: DataFrame, salt_column: str = _SALT_COLUMN) -> DataFrame:
        """Assign a salt to each row with a hot key. All other rows get salt 0."""
        salt = F.pmod(F.spark_partition_id(), self.piece_count())
        return df.withColumn(salt_column, F.coalesce(salt, F.lit(0)))

    def repeat(self, df: DataFrame, salt_column: str = _SALT_COLUMN) -> DataFrame:
        """Replicate each row with a hot key once per salt value."""
        max_salt = F.coalesce(self.piece_count() - 1, F.lit(0))
        return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner, left, semi or anti join ``left_df``, whose key distribution matches ``rows``."""
        join_keys = [self.key, *also_on]
        if fits_broadcast(right_df) or not self.pieces:
            return left_df.join(right_df, join_keys, how)
        return (
            self.split(left_df)
            .join(self.repeat(right_df), [*join_keys, _SALT_COLUMN], how)
            .drop(_SALT_COLUMN)
        )

    @cached_property
    def _laid_out(self) -> DataFrame:
        return materialize_bucketed(self.split(self.rows), [self.key, _SALT_COLUMN])

    def join_again(self, right_df: DataFrame) -> DataFrame:
        """Inner join ``rows`` to ``right_df``, shuffling ``rows`` at most once across all calls."""
        if fits_broadcast(right_df):
            return self.rows.join(right_df, self.key)
        return self._laid_out.join(
            self.repeat(right_df), [self.key, _SALT_COLUMN]
        ).drop(_SALT_COLUMN)


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``left_df.join(right_df, key, how)`` for a key that may be skewed in ``left_df``."""
    return HotKeys(left_df, key).join(left_df, right_df, how)


def join_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    parent_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join on a key that may be skewed on either side. Spark never splits the right side.

    Pass ``parent_hot_keys`` to sample a stored table instead of computing ``parents_df`` twice.
    """
    children_df = children_df.filter(F.col(key).isNotNull())
    parent_hot_keys = parent_hot_keys or HotKeys(parents_df, key)
    child_hot_keys = HotKeys(children_df, key)
    if fits_broadcast(children_df) or not child_hot_keys.pieces:
        return parent_hot_keys.join(parents_df, children_df, "left")
    replicated_parents_df = child_hot_keys.repeat(parents_df, "_child_piece")
    salted_children_df = child_hot_keys.split(children_df, "_child_piece").withColumn(
        "_matched", F.lit(True)
    )
    joined_df = parent_hot_keys.join(
        replicated_parents_df, salted_children_df, "left", also_on=["_child_piece"]
    )
    # A hot key always has children, so its unmatched parent replicas are artifacts of salting.
    should_keep = F.col("_matched") | child_hot_keys.piece_count().isNull()
    return joined_df.filter(should_keep).drop("_child_piece", "_matched")


@dataclass(frozen=True)
class Patch:
    """A conditional update that sets ``column`` to ``value`` where ``damaged`` is true.

    The value may reference columns of ``lookup``, which has one row per ``key``.
    """

    lookup: DataFrame
    key: str
    column: str
    damaged: Column
    value: Column


def _apply_patches(rows: DataFrame, patches: Sequence[Patch]) -> DataFrame:
    result_df = rows
    for patch in patches:
        join_key = F.when(patch.damaged, F.col(patch.key))
        joined_df = HotKeys(rows.withColumn("_wanted", join_key), "_wanted").join(
            result_df.withColumn("_wanted", join_key),
            patch.lookup.withColumnRenamed(patch.key, "_wanted"),
            "left",
        )
        patched_value = F.when(patch.damaged, patch.value).otherwise(
            F.col(patch.column)
        )
        result_df = joined_df.withColumn(patch.column, patched_value)
    return result_df.drop(*set(result_df.columns) - set(rows.columns))


def apply_patches(rows: DataFrame, *patches: Patch) -> DataFrame:
    """Update invalid rows from lookup tables without shuffling the valid rows.

    If a lookup is too large to broadcast, the invalid rows are materialized and joined separately.
    """
    if all(fits_broadcast(patch.lookup) for patch in patches):
        return _apply_patches(rows, patches)
    needs_patch = reduce(operator.or_, [patch.damaged for patch in patches])
    patched_df = _apply_patches(materialize(rows.filter(needs_patch)), patches)
    return rows.filter(~needs_patch.eqNullSafe(True)).unionByName(patched_df)
